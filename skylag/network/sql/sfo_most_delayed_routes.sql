WITH means AS (
    SELECT origin AS src, dest AS dst, dest_city AS dst_city, avg(arrdelay) AS average_arrival_delay
    FROM destination_flights
    WHERE year = 2008 AND origin = 'SFO' AND arrdelay > 0
    GROUP BY ALL
)
SELECT CAST(row_number() OVER worst_first AS INTEGER) AS position, *
FROM means
WINDOW worst_first AS (ORDER BY average_arrival_delay DESC, dst, dst_city)
ORDER BY position
LIMIT 10
