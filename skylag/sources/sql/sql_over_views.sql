WITH credited AS (
    SELECT dest, 'flight' AS relation FROM flights
    UNION ALL
    SELECT dest, 'late arrival' FROM carrier_flights WHERE arrdelay > 0
    UNION ALL
    SELECT dest, 'late departure' FROM carrier_flights WHERE depdelay > 0
)
SELECT state,
       count(*) FILTER (relation = 'flight') AS flights,
       count(*) FILTER (relation = 'late arrival') AS late_arrivals,
       count(*) FILTER (relation = 'late departure') AS late_departures
FROM credited JOIN airports ON iata = dest
GROUP BY state
