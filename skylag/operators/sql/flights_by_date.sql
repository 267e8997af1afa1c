SELECT * FROM core_flights ORDER BY year, month, dayofmonth
