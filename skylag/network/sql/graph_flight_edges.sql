SELECT origin AS src, dest AS dst, dest_city AS dst_city, dest_state AS dst_state, uniquecarrier,
       airline_name, flightnum, month, dayofmonth, dayofweek, arrdelay, depdelay
FROM destination_flights
WHERE year = 2008
