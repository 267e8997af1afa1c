SELECT * EXCLUDE (arrdelay), CAST(depdelay AS BIGINT) - arrdelay AS minutes_made_up
FROM core_flights
