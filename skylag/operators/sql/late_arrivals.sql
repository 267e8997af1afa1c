SELECT * FROM core_flights WHERE arrdelay > 0
