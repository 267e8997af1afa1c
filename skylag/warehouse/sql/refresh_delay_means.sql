SELECT uniquecarrier, year, month,
       count(*) AS late_flights, avg(arrdelay) AS average_arrival_delay
FROM corrected_flights
WHERE arrdelay > 0
GROUP BY ALL
