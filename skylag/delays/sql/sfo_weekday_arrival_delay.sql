SELECT dayofweek, week_day, avg(arrdelay) AS avg_arrival_delay
FROM carrier_flights
WHERE dest = 'SFO' AND arrdelay > 0
GROUP BY ALL
ORDER BY dayofweek NULLS LAST
