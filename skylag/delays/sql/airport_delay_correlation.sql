WITH levels AS MATERIALIZED (
    SELECT origin, flight_date, sum(greatest(depdelay, 0)) / count(*) AS level
    FROM calendar_flights
    WHERE depdelay IS NOT NULL AND origin IN (SELECT iata FROM airports)
    GROUP BY ALL
),
shifted AS (
    SELECT origin, level, lag_days, flight_date + lag_days AS later_date
    FROM levels, (VALUES (0), (1)) lags (lag_days)
)
SELECT a.origin AS src, b.origin AS dst, lag_days, count(*) AS paired_days,
       CASE WHEN min(a.level) < max(a.level) AND min(b.level) < max(b.level)
            THEN corr(a.level, b.level) END AS correlation
FROM shifted a
JOIN levels b ON b.flight_date = a.later_date AND b.origin <> a.origin
GROUP BY src, dst, lag_days
HAVING count(*) >= 30
