WITH RECURSIVE both_ways AS (
    SELECT src, dst FROM network_routes UNION ALL SELECT dst, src FROM network_routes
),
linked (id, other) AS (
    SELECT iata, iata FROM airports WHERE iata IS NOT NULL
    UNION
    SELECT id, dst FROM linked JOIN both_ways ON src = other
),
reaches (id, other) AS (
    SELECT iata, iata FROM airports WHERE iata IS NOT NULL
    UNION
    SELECT id, dst FROM reaches JOIN network_routes ON src = other
),
weak AS (
    SELECT id, min(other) AS weak_component, count(*) AS weak_size FROM linked GROUP BY id
),
strong AS (
    SELECT there.id, min(there.other) AS strong_component, count(*) AS strong_size
    FROM reaches there JOIN reaches back ON back.id = there.other AND back.other = there.id
    GROUP BY there.id
)
SELECT * FROM weak JOIN strong USING (id)
