SELECT year, month, dayofmonth AS day_of_month, dayofweek AS day_of_week, uniquecarrier AS carrier,
       flightnum AS flight_number, origin, dest AS destination, arrdelay AS arrival_delay,
       depdelay AS departure_delay
FROM core_flights
