WITH timetable AS MATERIALIZED (
    SELECT row_number() OVER () AS leg, uniquecarrier, origin, dest,
           (flight_date - DATE '1970-01-01') * 1440 + departure_minute AS leaves,
           leaves + whole_number(crselapsedtime) AS lands
    FROM calendar_flights
    WHERE uniquecarrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
      AND lands > leaves AND cancelled IS DISTINCT FROM 1
),
onward AS (
    SELECT a.leg, a.dest AS airport, a.uniquecarrier, count(b.leg) AS choices
    FROM timetable a
    LEFT JOIN timetable b
      ON b.uniquecarrier = a.uniquecarrier AND b.origin = a.dest AND b.dest <> a.origin
     AND b.leaves >= a.lands + 45 AND b.leaves <= a.lands + 240
    GROUP BY ALL
)
SELECT airport, uniquecarrier, count(*) AS arrivals, CAST(sum(choices) AS BIGINT) AS connections,
       count(*) FILTER (choices = 0) AS dead_ends
FROM onward
GROUP BY ALL
