WITH uses AS (
    SELECT 'uniquecarrier' AS column_name, uniquecarrier AS code,
           (SELECT count(*) FROM carriers c WHERE c.code = uniquecarrier) AS lookup_rows
    FROM flights
    UNION ALL
    SELECT 'origin', origin, (SELECT count(*) FROM airports WHERE iata = origin) FROM flights
    UNION ALL
    SELECT 'dest', dest, (SELECT count(*) FROM airports WHERE iata = dest) FROM flights
)
SELECT *, count(*) AS flights FROM uses WHERE lookup_rows <> 1 GROUP BY ALL
