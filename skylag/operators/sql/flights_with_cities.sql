SELECT f.*, a.city AS origin_city, b.city AS dest_city
FROM core_flights f
JOIN airports a ON a.iata = origin
JOIN airports b ON b.iata = dest
