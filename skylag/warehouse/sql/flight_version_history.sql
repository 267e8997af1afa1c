WITH messages AS (
    SELECT DISTINCT year, whole_number(month) AS month, dayofmonth, dayofweek, uniquecarrier,
           flightnum, origin, dest, whole_number(arrdelay) AS arrdelay,
           whole_number(depdelay) AS depdelay, update_id, reported_at AS valid_from, change_kind
    FROM flight_updates
),
chained AS (
    SELECT *, lead(valid_from) OVER in_turn AS valid_to, lead(update_id) OVER in_turn AS replaced_by,
           row_number() OVER in_turn AS turn
    FROM messages
    WHERE change_kind IN ('U', 'D')
      AND COLUMNS(['year', 'month', 'dayofmonth', 'uniquecarrier', 'flightnum', 'origin']) IS NOT NULL
    WINDOW in_turn AS (
        PARTITION BY year, month, dayofmonth, uniquecarrier, flightnum, origin
        ORDER BY valid_from NULLS FIRST, update_id
    )
)
SELECT * EXCLUDE (change_kind, turn) FROM chained WHERE change_kind = 'U'
UNION ALL
SELECT f.*, NULL, NULL, u.valid_from, u.update_id
FROM core_flights f
LEFT JOIN (SELECT * FROM chained WHERE turn = 1) u
    USING (year, month, dayofmonth, uniquecarrier, flightnum, origin)
