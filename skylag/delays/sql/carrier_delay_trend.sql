WITH means AS (
    SELECT uniquecarrier, year, month,
           count(*) AS late_flights, avg(arrdelay) AS average_arrival_delay
    FROM typed_flights
    WHERE arrdelay > 0 AND uniquecarrier IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT m.*, p.average_arrival_delay AS previous_average,
       m.average_arrival_delay / p.average_arrival_delay AS delay_ratio
FROM means m
LEFT JOIN means p
  ON p.uniquecarrier = m.uniquecarrier AND p.month = m.month AND p.year = CAST(m.year AS BIGINT) - 1
