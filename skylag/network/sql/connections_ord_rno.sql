WITH RECURSIVE legs AS (
    SELECT * FROM network_services
),
remaining (id, hops) AS (
    SELECT 'RNO', 0
    UNION
    SELECT src, hops + 1 FROM remaining JOIN legs ON dst = id WHERE hops < 3
),
chains (id, hops, to_go, route, services) AS (
    SELECT 'ORD', 0, min(hops), 'ORD', CAST(NULL AS VARCHAR) FROM remaining WHERE id = 'ORD'
    UNION ALL
    SELECT dst, c.hops + 1, to_go - 1, route || '>' || dst, concat_ws('>', services, service)
    FROM chains c
    JOIN legs ON src = c.id
    JOIN remaining r ON r.id = dst AND r.hops = to_go - 1
)
SELECT hops, route, services FROM chains WHERE to_go = 0
