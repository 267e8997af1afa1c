SELECT CASE grouping(dest_state, dest_city, dest)
           WHEN 0 THEN 'airport' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all'
       END AS grain,
       dest_state AS state, dest_city AS city, dest,
       count(*) AS late_flights, avg(arrdelay) AS average_arrival_delay
FROM destination_flights
WHERE arrdelay > 0
GROUP BY ROLLUP (dest_state, dest_city, dest)
HAVING count(*) > 0
