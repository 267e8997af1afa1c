SELECT * FROM core_flights WHERE dest IN ('IAD', 'DCA', 'ATL', 'BWI', 'BOS', 'JFK')
