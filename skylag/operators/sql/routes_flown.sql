SELECT DISTINCT uniquecarrier, origin, dest FROM flights
