WITH RECURSIVE edges AS (
    SELECT year, month, origin, dest
    FROM listed_flights
    WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
),
vertices AS (
    SELECT DISTINCT year, month, unnest([origin, dest]) AS id FROM edges
),
shares AS (
    SELECT year, month, origin AS id, dest AS dst,
           count(*) / sum(count(*)) OVER (PARTITION BY year, month, origin) AS share
    FROM edges
    GROUP BY year, month, origin, dest
    UNION ALL
    SELECT year, month, id, id, 0 FROM vertices
),
ranks (step, year, month, id, score) AS (
    SELECT 0, year, month, id, CAST(1 AS DOUBLE) FROM vertices
    UNION ALL
    SELECT step + 1, year, month, dst, 0.15 + 0.85 * sum(score * share)
    FROM ranks JOIN shares USING (year, month, id)
    WHERE step < 5
    GROUP BY step, year, month, dst
)
SELECT year, month, id, score / avg(score) OVER (PARTITION BY year, month) AS pagerank
FROM ranks
WHERE step = 5
