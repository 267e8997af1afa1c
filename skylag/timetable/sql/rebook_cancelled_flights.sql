WITH stranded AS MATERIALIZED (
    SELECT row_number() OVER () AS flight, *
    FROM clock_flights
    WHERE cancelled = 1 AND origin IS NOT NULL AND dest IS NOT NULL
),
flown AS (
    SELECT origin, dest, uniquecarrier, flightnum, scheduled + depdelay AS leaves
    FROM clock_flights
    WHERE cancelled IS DISTINCT FROM 1 AND diverted IS DISTINCT FROM 1
)
SELECT s.flight_date + to_minutes(s.departure_minute) AS scheduled_at,
       s.uniquecarrier, s.flightnum, s.origin, s.dest,
       f.uniquecarrier AS next_carrier, f.flightnum AS next_flightnum,
       f.leaves - s.scheduled AS wait_minutes
FROM stranded s
LEFT JOIN flown f ON f.origin = s.origin AND f.dest = s.dest AND f.leaves >= s.scheduled
QUALIFY row_number() OVER (PARTITION BY flight ORDER BY f.leaves, f.uniquecarrier, f.flightnum) = 1
