WITH timetable AS MATERIALIZED (
    SELECT uniquecarrier, origin, dest, arrdelay, depdelay, scheduled AS leaves,
           scheduled + whole_number(crselapsedtime) AS lands
    FROM clock_flights
    WHERE lands > leaves AND cancelled IS DISTINCT FROM 1
),
changes AS (
    SELECT a.dest AS airport, a.uniquecarrier, b.leaves - a.lands + b.depdelay - a.arrdelay AS wait
    FROM timetable a
    JOIN timetable b
      ON b.uniquecarrier = a.uniquecarrier AND b.origin = a.dest AND b.dest <> a.origin
     AND b.leaves - a.lands BETWEEN 45 AND 240
)
SELECT airport, uniquecarrier, count(*) AS connections, count(wait) AS measured,
       count(*) FILTER (wait < 45) AS missed, missed / nullif(measured, 0) AS missed_share
FROM changes
GROUP BY airport, uniquecarrier
