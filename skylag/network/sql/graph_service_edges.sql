SELECT DISTINCT origin AS src, dest AS dst, flightnum, uniquecarrier
FROM destination_flights
WHERE year = 2008
