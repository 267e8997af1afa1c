WITH RECURSIVE legs AS (
    SELECT false AS closed, src, dst FROM network_routes
    UNION ALL
    SELECT true, src, dst FROM network_routes WHERE 'ORD' NOT IN (src, dst)
),
distances (closed, src, dst, hops) USING KEY (closed, src, dst) AS (
    SELECT closed, src, dst, 1 FROM legs
    UNION ALL
    SELECT DISTINCT d.closed, d.src, l.dst, d.hops + 1
    FROM distances d
    JOIN legs l ON l.closed = d.closed AND l.src = d.dst
    ANTI JOIN recurring.distances k ON k.closed = d.closed AND k.src = d.src AND k.dst = l.dst
),
compared AS (
    SELECT b.src AS id, b.dst, a.hops - b.hops AS extra
    FROM distances b
    LEFT JOIN distances a ON a.closed AND a.src = b.src AND a.dst = b.dst
    WHERE NOT b.closed AND b.dst NOT IN (b.src, 'ORD')
)
SELECT id, count(dst) AS reachable, count(dst) - count(extra) AS cut_off,
       count(*) FILTER (extra > 0) AS lengthened,
       CAST(coalesce(sum(extra), 0) AS BIGINT) AS extra_hops
FROM (SELECT DISTINCT unnest([src, dst]) AS id FROM network_routes)
LEFT JOIN compared USING (id)
WHERE id <> 'ORD'
GROUP BY id
