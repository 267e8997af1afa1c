WITH checked AS (
    SELECT uniquecarrier,
           flight_date IS NULL AS no_date,
           flight_date IS NOT NULL AND isodow(flight_date) IS DISTINCT FROM dayofweek AS wrong_day,
           CAST(arrdelay AS BIGINT) - depdelay
               <> CAST(whole_number(actualelapsedtime) AS BIGINT) - whole_number(crselapsedtime)
               AS wrong_elapsed,
           arrdelay >= 15 AND arrdelay <> CAST(carrierdelay AS BIGINT) + weatherdelay + nasdelay
               + securitydelay + lateaircraftdelay AS wrong_causes
    FROM calendar_flights
)
SELECT uniquecarrier, count(*) AS flights,
       count(*) FILTER (no_date) AS bad_date,
       count(*) FILTER (wrong_day) AS bad_weekday,
       count(*) FILTER (wrong_elapsed) AS bad_elapsed,
       count(*) FILTER (wrong_causes) AS bad_causes,
       count(*) FILTER (no_date OR wrong_day OR wrong_elapsed OR wrong_causes) AS bad_flights
FROM checked
GROUP BY uniquecarrier
