SELECT * FROM core_flights
