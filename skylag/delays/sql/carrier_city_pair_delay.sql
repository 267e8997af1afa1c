SELECT airline_name, a.city AS origin_city, dest_city, avg(arrdelay) AS average_arrival_delay
FROM destination_flights
JOIN airports a ON a.iata = origin
WHERE arrdelay > 0
GROUP BY ALL
ORDER BY average_arrival_delay, airline_name, origin_city, dest_city
