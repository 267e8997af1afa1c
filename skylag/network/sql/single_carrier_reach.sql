WITH RECURSIVE legs AS (
    SELECT DISTINCT uniquecarrier, origin AS airport, dest FROM network_flights
),
alone (uniquecarrier, airport, hops) AS (
    SELECT uniquecarrier, dest, 1 FROM legs WHERE airport = 'ORD'
    UNION
    SELECT uniquecarrier, dest, hops + 1
    FROM alone JOIN legs USING (uniquecarrier, airport)
    WHERE hops < 10
),
together (airport, hops) AS (
    SELECT 'ORD', 0
    UNION
    SELECT dest, hops + 1 FROM together JOIN legs USING (airport) WHERE hops < 10
)
SELECT uniquecarrier, airport, min(alone.hops) AS hops, min(together.hops) AS any_carrier_hops
FROM alone JOIN together USING (airport)
WHERE airport <> 'ORD'
GROUP BY ALL
