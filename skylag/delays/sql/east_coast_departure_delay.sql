SELECT month, month_name, avg(depdelay) AS average_dep_delay
FROM carrier_flights
WHERE dest IN ('IAD', 'DCA', 'ATL', 'BWI', 'BOS', 'JFK') AND depdelay > 0
GROUP BY ALL
ORDER BY month NULLS LAST
