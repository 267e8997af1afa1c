SELECT * FROM typed_flights
