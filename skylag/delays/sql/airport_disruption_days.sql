WITH days AS (
    SELECT origin, flight_date, count(*) AS flights, sum(greatest(depdelay, 0)) AS total
    FROM calendar_flights
    WHERE origin IS NOT NULL AND depdelay IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY ALL
)
SELECT d.origin, d.flight_date, d.flights,
       d.total / d.flights AS mean_delay,
       sum(e.total) / sum(e.flights) AS baseline,
       coalesce(
           d.total >= 15 * d.flights AND d.total * sum(e.flights) >= 2 * sum(e.total) * d.flights,
           false
       ) AS disrupted
FROM days d
LEFT JOIN days e ON e.origin = d.origin AND d.flight_date - e.flight_date BETWEEN 1 AND 28
GROUP BY d.origin, d.flight_date, d.flights, d.total
