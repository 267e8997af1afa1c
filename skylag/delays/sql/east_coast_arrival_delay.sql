SELECT month, month_name, avg(arrdelay) AS average_arr_delay
FROM carrier_flights
WHERE dest IN ('IAD', 'DCA', 'ATL', 'BWI', 'BOS', 'JFK') AND arrdelay > 0
GROUP BY ALL
ORDER BY month NULLS LAST
