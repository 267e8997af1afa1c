WITH ordered AS (
    SELECT dest, uniquecarrier, count(*) AS flights, list(arrdelay ORDER BY arrdelay) AS delays
    FROM typed_flights
    WHERE dest IS NOT NULL AND uniquecarrier IS NOT NULL AND arrdelay IS NOT NULL
    GROUP BY ALL
)
SELECT dest, uniquecarrier, flights,
       delays[(flights * 50 + 99) // 100] AS p50,
       delays[(flights * 90 + 99) // 100] AS p90,
       delays[(flights * 99 + 99) // 100] AS p99
FROM ordered
