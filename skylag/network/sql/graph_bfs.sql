WITH RECURSIVE legs AS (
    SELECT src, dst, count(*) AS services FROM network_services GROUP BY ALL
),
remaining (id, hops) AS (
    SELECT iata, 0 FROM airports WHERE state = 'XS'
    UNION
    SELECT src, hops + 1 FROM remaining JOIN legs ON dst = id WHERE hops < 10
),
nearest AS (
    SELECT *
    FROM remaining
    WHERE id IN (SELECT iata FROM airports WHERE state = 'XN')
    QUALIFY hops = min(hops) OVER ()
),
chains (id, hops, to_go, route, itineraries) AS (
    SELECT id, 0, hops, id, CAST(1 AS BIGINT) FROM nearest
    UNION ALL
    SELECT dst, c.hops + 1, to_go - 1, route || '>' || dst, itineraries * services
    FROM chains c
    JOIN legs ON src = c.id
    JOIN remaining r ON r.id = dst AND r.hops = to_go - 1
)
SELECT hops, route, itineraries FROM chains WHERE to_go = 0
