SELECT month, month_name, avg(depdelay) AS avg_dep_delay
FROM carrier_flights
WHERE dest = 'ORD' AND depdelay > 0
GROUP BY ALL
ORDER BY month NULLS LAST
