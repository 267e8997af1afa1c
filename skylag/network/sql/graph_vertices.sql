SELECT DISTINCT iata AS id, airport, state, city FROM airports
