SELECT uniquecarrier, origin, dest, avg(arrdelay) AS average_arrival_delay
FROM core_flights
GROUP BY ALL
