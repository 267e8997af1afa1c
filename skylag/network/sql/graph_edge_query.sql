WITH vertices AS (SELECT DISTINCT iata, state FROM airports)
SELECT a.state AS src_state, b.state AS dst_state,
       count(*) AS edges, avg(arrdelay) AS average_arrival_delay
FROM destination_flights
JOIN vertices a ON a.iata = origin
JOIN vertices b ON b.iata = dest
WHERE year = 2008 AND arrdelay > 0 AND dest <> 'SJC'
GROUP BY ALL
