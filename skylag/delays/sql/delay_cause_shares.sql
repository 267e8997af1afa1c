WITH causes AS (
    SELECT uniquecarrier, year, cause, count(*) AS flights, CAST(sum(delay) AS BIGINT) AS minutes
    FROM typed_flights
    UNPIVOT (
        delay FOR cause IN (carrierdelay, weatherdelay, nasdelay, securitydelay, lateaircraftdelay)
    )
    WHERE delay > 0
    GROUP BY ALL
)
SELECT *, minutes / sum(minutes) OVER (PARTITION BY uniquecarrier, year) AS share
FROM causes
