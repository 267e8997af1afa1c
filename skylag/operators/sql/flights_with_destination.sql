SELECT f.*, description AS airline_name,
       airport AS dest_airport, city AS dest_city, state AS dest_state
FROM core_flights f
JOIN carriers ON code = uniquecarrier
JOIN airports ON iata = dest
