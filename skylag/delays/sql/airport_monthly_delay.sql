WITH ends AS (
    SELECT 'origin' AS side, origin AS airport, month, arrdelay, depdelay FROM carrier_flights
    UNION ALL
    SELECT 'dest', dest, month, arrdelay, depdelay FROM carrier_flights
)
SELECT side, airport, month,
       count(*) FILTER (arrdelay > 0) AS late_arrivals,
       avg(arrdelay) FILTER (arrdelay > 0) AS average_arr_delay,
       count(*) FILTER (depdelay > 0) AS late_departures,
       avg(depdelay) FILTER (depdelay > 0) AS average_dep_delay
FROM ends
WHERE airport IS NOT NULL AND (arrdelay > 0 OR depdelay > 0)
GROUP BY ALL
