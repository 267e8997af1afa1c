WITH ends AS (
    SELECT origin AS id, dest AS bound_for, NULL AS came_from, uniquecarrier FROM network_flights
    UNION ALL
    SELECT dest, NULL, origin, uniquecarrier FROM network_flights
)
SELECT id, count(bound_for) AS departures, count(came_from) AS arrivals,
       count(DISTINCT bound_for) AS destinations, count(DISTINCT came_from) AS origins,
       count(DISTINCT uniquecarrier) AS carriers
FROM (SELECT DISTINCT iata AS id FROM airports WHERE iata IS NOT NULL)
LEFT JOIN ends USING (id)
GROUP BY id
