WITH timed AS (
    SELECT year, origin, dest, uniquecarrier, arrdelay,
           whole_number(crselapsedtime) AS planned, whole_number(actualelapsedtime) AS taken
    FROM typed_flights
),
padded AS (
    SELECT *, quantile_disc(taken, 0.5) OVER (PARTITION BY year, origin, dest) AS typical_minutes,
           CAST(planned AS BIGINT) - typical_minutes AS padding
    FROM timed
    WHERE COLUMNS(*) IS NOT NULL AND planned > 0 AND taken > 0
)
SELECT year, origin, dest, uniquecarrier, count(*) AS flights, typical_minutes,
       avg(padding) AS mean_padding, count(*) FILTER (arrdelay <= 0) AS punctual_flights,
       count(*) FILTER (arrdelay <= 0 AND arrdelay + padding > 0) AS saved_by_padding
FROM padded
GROUP BY ALL
