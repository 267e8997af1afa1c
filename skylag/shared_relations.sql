WITH typed_flights AS (
    SELECT * REPLACE (
        whole_number(month) AS month,
        whole_number(arrdelay) AS arrdelay,
        whole_number(depdelay) AS depdelay,
        whole_number(carrierdelay) AS carrierdelay,
        whole_number(weatherdelay) AS weatherdelay,
        whole_number(nasdelay) AS nasdelay,
        whole_number(securitydelay) AS securitydelay,
        whole_number(lateaircraftdelay) AS lateaircraftdelay
    )
    FROM flights
),

core_flights AS (
    SELECT year, month, dayofmonth, dayofweek, uniquecarrier, flightnum, origin, dest,
           arrdelay, depdelay
    FROM typed_flights
),

-- Typed flights with their labels, date and scheduled minute of departure, each null if not real.
calendar_flights AS (
    SELECT *,
           CASE WHEN month BETWEEN 1 AND 12
                THEN strftime(make_date(2001, month, 1), '%b') END AS month_name,
           CASE WHEN dayofweek BETWEEN 1 AND 7
                THEN dayname(make_date(2001, 1, dayofweek)) END AS week_day,
           CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
                     AND dayofmonth BETWEEN 1 AND 31
                THEN TRY_CAST(printf('%04d-%02d-%02d', year, month, dayofmonth) AS DATE)
           END AS flight_date,
           CASE WHEN crsdeptime BETWEEN 0 AND 2359 AND crsdeptime % 100 < 60
                THEN crsdeptime // 100 * 60 + crsdeptime % 100 END AS departure_minute
    FROM typed_flights
),

-- The flights with a real date and time, as minutes since 1970.
clock_flights AS (
    SELECT *, (flight_date - DATE '1970-01-01') * 1440 + departure_minute AS scheduled
    FROM calendar_flights
    WHERE scheduled IS NOT NULL
),

-- One row per flight and matching carrier row.
carrier_flights AS (
    SELECT f.*, c.description AS airline_name
    FROM calendar_flights f
    JOIN carriers c ON c.code = f.uniquecarrier
),

-- One row per flight, matching carrier row and matching destination row.
destination_flights AS (
    SELECT f.*, a.airport AS dest_airport, a.city AS dest_city, a.state AS dest_state
    FROM carrier_flights f
    JOIN airports a ON a.iata = f.dest
),

-- Flights whose three codes are all listed, once each.
listed_flights AS (
    SELECT *
    FROM typed_flights
    WHERE uniquecarrier IN (SELECT code FROM carriers)
      AND origin IN (SELECT iata FROM airports)
      AND dest IN (SELECT iata FROM airports)
),

network_flights AS (
    SELECT * FROM listed_flights WHERE year = 2008 AND origin <> dest
),

network_routes AS (
    SELECT origin AS src, dest AS dst, count(*) AS flights FROM network_flights GROUP BY ALL
),

network_services AS (
    SELECT DISTINCT origin AS src, dest AS dst, concat(uniquecarrier, ':', flightnum) AS service
    FROM network_flights
),

-- The deciding update of each flight key, withdrawals included.
winning_updates AS (
    SELECT *
    FROM (
        SELECT * REPLACE (
            whole_number(month) AS month,
            whole_number(arrdelay) AS arrdelay,
            whole_number(depdelay) AS depdelay
        )
        FROM flight_updates
    )
    WHERE change_kind IN ('U', 'D')
      AND year IS NOT NULL AND month IS NOT NULL AND dayofmonth IS NOT NULL
      AND uniquecarrier IS NOT NULL AND flightnum IS NOT NULL AND origin IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY year, month, dayofmonth, uniquecarrier, flightnum, origin
        ORDER BY reported_at DESC NULLS LAST, update_id DESC
    ) = 1
),

corrected_flights AS (
    SELECT *, CAST(NULL AS BIGINT) AS update_id
    FROM core_flights
    ANTI JOIN winning_updates USING (year, month, dayofmonth, uniquecarrier, flightnum, origin)
    UNION ALL
    SELECT year, month, dayofmonth, dayofweek, uniquecarrier, flightnum, origin, dest,
           arrdelay, depdelay, update_id
    FROM winning_updates
    WHERE change_kind = 'U'
)

