WITH RECURSIVE distances (src, dst, hops, paths) USING KEY (src, dst) AS (
    SELECT src, dst, 1, CAST(1 AS DOUBLE) FROM network_routes
    UNION ALL
    SELECT d.src, r.dst, d.hops + 1, sum(d.paths)
    FROM distances d
    JOIN network_routes r ON r.src = d.dst AND r.dst <> d.src
    ANTI JOIN recurring.distances k ON k.src = d.src AND k.dst = r.dst
    GROUP BY d.src, r.dst, d.hops
),
passing AS (
    SELECT a.dst AS id, fsum(a.paths * b.paths / whole.paths) AS share
    FROM distances a
    JOIN distances b ON b.src = a.dst
    JOIN distances whole ON whole.src = a.src AND whole.dst = b.dst AND whole.hops = a.hops + b.hops
    GROUP BY a.dst
)
SELECT id, coalesce(share, 0) AS betweenness
FROM (SELECT DISTINCT unnest([src, dst]) AS id FROM network_routes)
LEFT JOIN passing USING (id)
