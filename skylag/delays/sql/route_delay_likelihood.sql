SELECT origin, dest, count(*) AS flights,
       avg(CAST(arrdelay > 0 AS INTEGER)) AS late_share,
       avg(CAST(arrdelay >= 15 AS INTEGER)) AS significant_share,
       avg(arrdelay) AS mean_delay,
       avg(arrdelay) FILTER (arrdelay > 0) AS mean_when_late
FROM typed_flights
WHERE origin IS NOT NULL AND dest IS NOT NULL AND arrdelay IS NOT NULL
GROUP BY ALL
