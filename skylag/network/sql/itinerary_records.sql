WITH RECURSIVE searches (search_name, start, goal, max_legs, barred) AS (
    VALUES ('ord_rno', 'ORD', 'RNO', 3, NULL), ('rno_stl_avoid_sjc', 'RNO', 'STL', 10, 'SJC')
),
places AS (
    SELECT DISTINCT iata AS id, {'id': iata, 'city': city} AS place FROM airports
),
services AS (
    SELECT DISTINCT search_name, max_legs, origin AS src, dest AS dst,
           {'src': origin, 'dst': dest, 'flightnum': flightnum, 'uniquecarrier': uniquecarrier} AS leg
    FROM network_flights
    JOIN searches ON dest IS DISTINCT FROM barred
),
remaining (search_name, id, hops) AS (
    SELECT search_name, goal, 0 FROM searches
    UNION
    SELECT s.search_name, src, hops + 1
    FROM remaining r
    JOIN services s ON s.search_name = r.search_name AND dst = id
    WHERE hops < max_legs
),
chains (search_name, id, to_go, stops, legs) AS (
    SELECT search_name, start, min(hops), [place], (SELECT list(leg)[:0] FROM services)
    FROM searches
    JOIN remaining r USING (search_name)
    JOIN places p ON p.id = r.id
    WHERE r.id = start
    GROUP BY search_name, start, place
    UNION ALL
    SELECT c.search_name, dst, to_go - 1, list_append(stops, place), list_append(legs, leg)
    FROM chains c
    JOIN services s ON s.search_name = c.search_name AND src = c.id
    JOIN remaining r ON r.search_name = c.search_name AND r.id = dst AND r.hops = to_go - 1
    JOIN places p ON p.id = dst
)
SELECT search_name, CAST(len(legs) AS INTEGER) AS hops, stops, legs FROM chains WHERE to_go = 0
