SELECT CAST(row_number() OVER by_delay AS INTEGER) AS position, *
FROM core_flights
WHERE arrdelay IS NOT NULL
WINDOW by_delay AS (
    ORDER BY arrdelay, year, month, dayofmonth, dayofweek, uniquecarrier, flightnum,
             origin, dest, depdelay
)
ORDER BY position
LIMIT 5
