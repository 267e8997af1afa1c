WITH detours AS (
    SELECT a.src, b.dst, a.dst AS stop, least(a.flights, b.flights) AS capacity
    FROM network_routes a JOIN network_routes b ON b.src = a.dst
)
SELECT src, dst, flights, count(stop) AS alternatives,
       first(stop ORDER BY capacity DESC, stop) AS best_stop, max(capacity) AS best_capacity
FROM network_routes LEFT JOIN detours USING (src, dst)
GROUP BY ALL
