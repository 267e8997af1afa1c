WITH delays AS (
    SELECT dest, 'arrdelay' AS measure, month, month_name, arrdelay AS delay FROM carrier_flights
    UNION ALL
    SELECT dest, 'depdelay', month, month_name, depdelay FROM carrier_flights
),
means AS (
    SELECT dest, measure, month, month_name, avg(delay) AS average_delay, count(*) AS late_flights
    FROM delays
    WHERE dest IS NOT NULL AND month BETWEEN 1 AND 12 AND delay > 0
    GROUP BY ALL
)
SELECT *
FROM means
QUALIFY row_number() OVER (PARTITION BY dest, measure ORDER BY average_delay, month) = 1
