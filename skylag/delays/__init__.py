"""Flight delay analyses by month, weekday, carrier, airport, route and region."""
