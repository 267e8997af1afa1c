SELECT * FROM core_flights WHERE origin = 'SFO' AND dest <> 'SJC' AND arrdelay > 0
