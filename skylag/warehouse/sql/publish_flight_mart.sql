WITH airlines AS (
    SELECT code, min(description) AS airline_name FROM carriers GROUP BY code
),
states AS (
    SELECT iata, min(state) AS state FROM airports GROUP BY iata
)
SELECT CAST(year(flight_date) AS INTEGER) AS year, CAST(quarter(flight_date) AS INTEGER) AS quarter,
       airline_name, o.state AS origin_state, d.state AS dest_state, count(*) AS flights,
       count(*) FILTER (arrdelay > 0) AS late_flights,
       avg(arrdelay) FILTER (arrdelay > 0) AS average_arrival_delay
FROM calendar_flights
LEFT JOIN airlines ON code = uniquecarrier
LEFT JOIN states o ON o.iata = origin
LEFT JOIN states d ON d.iata = dest
GROUP BY ALL
