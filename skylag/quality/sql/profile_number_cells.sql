WITH names AS (
    SELECT unnest(['month', 'arrdelay', 'depdelay', 'carrierdelay', 'weatherdelay', 'nasdelay',
                   'securitydelay', 'lateaircraftdelay']) AS column_name
),
cells AS (
    SELECT column_name, whole_number(cell) AS number,
           CASE WHEN cell IS NULL THEN 'null'
                WHEN trim(cell, ' ') = 'NA' THEN 'na'
                WHEN number IS NULL THEN 'bad' END AS kind
    FROM flights
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (month, arrdelay, depdelay, carrierdelay, weatherdelay, nasdelay,
                                 securitydelay, lateaircraftdelay)
    )
)
SELECT column_name,
       count(*) FILTER (kind = 'null') AS null_cells,
       count(*) FILTER (kind = 'na') AS na_cells,
       count(number) AS number_cells,
       count(*) FILTER (kind = 'bad') AS bad_cells,
       min(number) AS min_value,
       max(number) AS max_value
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
