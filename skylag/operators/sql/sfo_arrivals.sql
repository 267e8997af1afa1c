SELECT * FROM core_flights WHERE dest = 'SFO'
