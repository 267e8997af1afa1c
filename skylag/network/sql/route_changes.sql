WITH flown AS (
    SELECT CAST(year AS BIGINT) AS year, uniquecarrier, origin, dest, count(*) AS flights
    FROM flights
    WHERE year IS NOT NULL AND uniquecarrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    GROUP BY ALL
),
flown_before AS (SELECT * REPLACE (year + 1 AS year) FROM flown),
compared AS (
    SELECT year, uniquecarrier, origin, dest, f.flights AS this_year, b.flights AS last_year
    FROM flown f FULL JOIN flown_before b USING (year, uniquecarrier, origin, dest)
)
SELECT CAST(year AS INTEGER) AS year, uniquecarrier, origin, dest,
       if(last_year IS NULL, 'opened', 'dropped') AS status,
       coalesce(this_year, last_year) AS flights
FROM compared c
WHERE (this_year IS NULL OR last_year IS NULL)
  AND c.year IN (SELECT year FROM flown INTERSECT SELECT year FROM flown_before)
