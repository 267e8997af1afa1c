SELECT f.*, description AS airline_name
FROM core_flights f
JOIN carriers ON code = uniquecarrier
