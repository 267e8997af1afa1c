WITH distinct_legs AS (
    SELECT DISTINCT tailnum, flight_date, crsdeptime, origin, dest, depdelay, arrdelay
    FROM calendar_flights
    WHERE tailnum NOT IN ('', 'NA')
),
linked AS (
    SELECT *, row_number() OVER in_turn AS leg_no,
           depdelay > 0 AND lag(arrdelay) OVER in_turn > 0 AND lag(dest) OVER in_turn = origin
               AS continues
    FROM distinct_legs
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW in_turn AS (
        PARTITION BY tailnum, flight_date ORDER BY crsdeptime, origin, dest, depdelay, arrdelay
    )
),
runs AS (
    SELECT *, max(if(continues, NULL, leg_no))
                  OVER (PARTITION BY tailnum, flight_date ORDER BY leg_no) AS first_leg
    FROM linked
)
SELECT tailnum, flight_date,
       CAST(row_number() OVER (PARTITION BY tailnum, flight_date ORDER BY first_leg) AS INTEGER)
           AS chain_no,
       arg_min(origin, leg_no) AS first_origin, arg_max(dest, leg_no) AS last_dest,
       CAST(count(*) AS INTEGER) AS legs, arg_min(arrdelay, leg_no) AS first_arrdelay,
       CAST(sum(depdelay) FILTER (leg_no > first_leg) AS BIGINT) AS knock_on_minutes
FROM runs
GROUP BY tailnum, flight_date, first_leg
HAVING count(*) > 1
