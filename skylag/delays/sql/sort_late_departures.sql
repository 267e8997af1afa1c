SELECT rank() OVER (ORDER BY depdelay DESC) AS delay_rank, year, month, dayofmonth, dayofweek,
       uniquecarrier, flightnum, origin, dest, arrdelay, depdelay, airline_name
FROM carrier_flights
WHERE depdelay > 0
ORDER BY delay_rank
