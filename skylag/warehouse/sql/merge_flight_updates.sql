SELECT * FROM corrected_flights
