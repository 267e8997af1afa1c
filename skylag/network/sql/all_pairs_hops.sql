WITH RECURSIVE walks (src, dst, hops, routings) AS (
    SELECT src, dst, 1, CAST(1 AS HUGEINT) FROM network_routes
    UNION ALL
    SELECT w.src, r.dst, hops + 1, sum(routings)
    FROM walks w JOIN network_routes r ON r.src = w.dst
    WHERE hops < 10
    GROUP BY w.src, r.dst, hops
)
SELECT src, dst, min(hops) AS hops, CAST(first(routings ORDER BY hops) AS BIGINT) AS routings
FROM walks
WHERE src <> dst
GROUP BY src, dst
