SELECT *, count(*) AS copies FROM flights GROUP BY ALL
