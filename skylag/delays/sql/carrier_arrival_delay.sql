SELECT uniquecarrier, airline_name, avg(arrdelay) AS average_arrival_delay
FROM carrier_flights
WHERE arrdelay > 0
GROUP BY ALL
ORDER BY uniquecarrier, airline_name NULLS LAST
