SELECT * FROM core_flights WHERE month < 3
