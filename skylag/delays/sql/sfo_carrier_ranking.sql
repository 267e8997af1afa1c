WITH means AS (
    SELECT uniquecarrier, airline_name, avg(arrdelay) AS average_arrival_delay
    FROM carrier_flights
    WHERE dest = 'SFO' AND depdelay > 0
    GROUP BY ALL
)
SELECT CAST(row_number() OVER best_first AS INTEGER) AS position, *
FROM means
WINDOW best_first AS (ORDER BY average_arrival_delay, uniquecarrier, airline_name)
ORDER BY position
