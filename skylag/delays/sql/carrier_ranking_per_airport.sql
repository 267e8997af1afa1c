WITH means AS (
    SELECT dest, uniquecarrier, airline_name,
           count(*) AS late_flights, avg(arrdelay) AS average_arrival_delay
    FROM carrier_flights
    WHERE arrdelay > 0 AND dest IS NOT NULL
    GROUP BY ALL
)
SELECT dest, CAST(row_number() OVER best_first AS INTEGER) AS position, * EXCLUDE (dest)
FROM means
WINDOW best_first AS (PARTITION BY dest ORDER BY average_arrival_delay, uniquecarrier, airline_name)
