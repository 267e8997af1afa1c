SELECT year, month, dayofmonth, uniquecarrier, flightnum, origin,
       whole_number(actualelapsedtime) AS actualelapsedtime,
       whole_number(crselapsedtime) AS crselapsedtime,
       whole_number(airtime) AS airtime,
       whole_number(taxiin) AS taxiin,
       whole_number(taxiout) AS taxiout,
       whole_number(distance) AS distance
FROM typed_flights
