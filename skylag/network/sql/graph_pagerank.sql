WITH RECURSIVE vertices AS (
    SELECT DISTINCT iata AS id FROM airports WHERE iata IS NOT NULL
),
shares AS (
    SELECT origin AS src, dest AS dst, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share
    FROM destination_flights
    WHERE origin IN (SELECT id FROM vertices)
    GROUP BY origin, dest
    UNION ALL
    SELECT id, id, 0 FROM vertices
),
ranks (step, id, score) AS (
    SELECT 0, id, CAST(1 AS DOUBLE) FROM vertices
    UNION ALL
    SELECT step + 1, dst, 0.15 + 0.85 * sum(score * share)
    FROM ranks JOIN shares ON src = id
    WHERE step < 5
    GROUP BY step, dst
),
scaled AS (
    SELECT id, score / avg(score) OVER () AS pagerank FROM ranks WHERE step = 5
)
SELECT * FROM scaled
