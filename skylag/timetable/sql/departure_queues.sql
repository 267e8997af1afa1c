WITH taxiing AS MATERIALIZED (
    SELECT row_number() OVER () AS flight, origin, scheduled + depdelay AS leaves,
           whole_number(taxiout) AS minutes
    FROM clock_flights
    WHERE origin IS NOT NULL AND depdelay IS NOT NULL AND whole_number(taxiout) > 0
      AND cancelled IS DISTINCT FROM 1
),
queues AS (
    SELECT a.flight, a.origin, a.minutes, count(b.flight) AS queue_length
    FROM taxiing a
    LEFT JOIN taxiing b
      ON b.origin = a.origin AND b.leaves < a.leaves AND b.leaves + b.minutes > a.leaves
    GROUP BY ALL
)
SELECT origin, queue_length, count(*) AS departures, avg(minutes) AS mean_taxi_minutes
FROM queues
GROUP BY ALL
