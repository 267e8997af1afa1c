SELECT year, month, count(*) AS flights, count(arrdelay) AS arrdelay_count,
       CAST(coalesce(sum(arrdelay), 0) AS BIGINT) AS arrdelay_sum,
       CAST(coalesce(sum(depdelay), 0) AS BIGINT) AS depdelay_sum
FROM typed_flights
GROUP BY ALL
