WITH means AS (
    SELECT year, origin AS src, dest AS dst, dest_city AS dst_city,
           count(*) AS late_flights, avg(arrdelay) AS average_arrival_delay
    FROM destination_flights
    WHERE arrdelay > 0 AND year IS NOT NULL AND origin IS NOT NULL
    GROUP BY ALL
)
SELECT year, src, CAST(row_number() OVER worst_first AS INTEGER) AS position,
       dst, dst_city, late_flights, average_arrival_delay
FROM means
WINDOW worst_first AS (PARTITION BY year, src ORDER BY average_arrival_delay DESC, dst, dst_city)
QUALIFY position <= 10
