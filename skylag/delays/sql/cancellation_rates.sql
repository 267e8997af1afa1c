SELECT uniquecarrier, year, month, count(*) AS flights,
       count(*) FILTER (cancelled = 1) AS cancelled_flights,
       count(*) FILTER (diverted = 1) AS diverted_flights,
       count(*) FILTER (cancelled = 1) / count(*) AS cancelled_share,
       count(*) FILTER (cancelled = 1 AND cancellationcode = 'A') AS by_carrier,
       count(*) FILTER (cancelled = 1 AND cancellationcode = 'B') AS by_weather,
       count(*) FILTER (cancelled = 1 AND cancellationcode = 'C') AS by_air_system,
       count(*) FILTER (cancelled = 1 AND cancellationcode = 'D') AS by_security,
       count(*) FILTER (
           cancelled = 1 AND coalesce(cancellationcode, '') NOT IN ('A', 'B', 'C', 'D')
       ) AS by_unknown
FROM typed_flights
GROUP BY ALL
