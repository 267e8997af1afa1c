SELECT origin, dest, count(*) AS late_flights
FROM typed_flights
WHERE arrdelay > 0 AND origin IS NOT NULL AND dest IS NOT NULL
GROUP BY origin, dest
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
