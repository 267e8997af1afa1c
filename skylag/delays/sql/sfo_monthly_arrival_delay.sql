SELECT month, month_name, avg(arrdelay) AS total_arrival_delay
FROM carrier_flights
WHERE dest = 'SFO' AND arrdelay > 0
GROUP BY ALL
ORDER BY month NULLS LAST
