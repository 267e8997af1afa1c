WITH RECURSIVE timetable AS (
    SELECT flight_date, origin AS airport, dest, departure_minute AS leaves,
           departure_minute + CAST(whole_number(crselapsedtime) AS BIGINT) AS lands
    FROM calendar_flights
    WHERE flight_date IS NOT NULL AND dest IS NOT NULL AND lands > leaves
      AND cancelled IS DISTINCT FROM 1
),
journeys (flight_date, airport, landed, legs) AS (
    SELECT flight_date, dest, lands, 1 FROM timetable WHERE airport = 'ORD'
    UNION
    SELECT flight_date, dest, lands, legs + 1
    FROM journeys JOIN timetable USING (flight_date, airport)
    WHERE legs < 3 AND leaves >= landed + 45
)
SELECT flight_date, airport, landed AS arrival_minute, legs
FROM journeys
WHERE airport <> 'ORD'
QUALIFY row_number() OVER (PARTITION BY flight_date, airport ORDER BY landed, legs) = 1
