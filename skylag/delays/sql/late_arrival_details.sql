SELECT year, month, dayofmonth, dayofweek, uniquecarrier, flightnum, origin, dest, arrdelay,
       depdelay, month_name, week_day, airline_name, a.city AS origin_city, dest_city
FROM destination_flights
JOIN airports a ON a.iata = origin
WHERE arrdelay > 0
