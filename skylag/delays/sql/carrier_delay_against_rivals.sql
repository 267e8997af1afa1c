WITH shares AS (
    SELECT uniquecarrier, origin, dest, year, month, count(*) AS flights, sum(arrdelay) AS total
    FROM typed_flights
    WHERE arrdelay IS NOT NULL AND month BETWEEN 1 AND 12
    GROUP BY ALL
),
compared AS (
    SELECT own.*, sum(rival.total) / sum(rival.flights) AS benchmark
    FROM shares own
    JOIN shares rival USING (origin, dest, year, month)
    WHERE rival.uniquecarrier <> own.uniquecarrier
    GROUP BY ALL
)
SELECT uniquecarrier, CAST(sum(flights) AS BIGINT) AS compared_flights,
       sum(total) / sum(flights) AS own_mean,
       sum(benchmark * flights) / sum(flights) AS rival_mean
FROM compared
GROUP BY ALL
