WITH legs AS (
    SELECT DISTINCT tailnum, scheduled + depdelay AS departure,
           departure + whole_number(actualelapsedtime) AS arrival, origin, dest
    FROM clock_flights
    WHERE tailnum NOT IN ('', 'NA') AND arrival > departure
      AND origin IS NOT NULL AND dest IS NOT NULL
),
followed AS (
    SELECT *, departure - lag(arrival) OVER in_turn AS ground,
           origin = lag(dest) OVER in_turn AS same_place
    FROM legs
    WINDOW in_turn AS (PARTITION BY tailnum ORDER BY departure, arrival, origin, dest)
)
SELECT tailnum, count(*) AS legs, CAST(sum(arrival - departure) AS BIGINT) AS block_minutes,
       count(*) FILTER (ground >= 0 AND same_place) AS turns,
       count(*) FILTER (ground >= 0 AND NOT same_place) AS breaks,
       count(*) FILTER (ground < 0) AS clashes,
       quantile_disc(ground, 0.5) FILTER (ground >= 0 AND same_place) AS median_turn_minutes
FROM followed
GROUP BY tailnum
