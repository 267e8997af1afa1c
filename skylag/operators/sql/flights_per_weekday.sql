SELECT dayofweek, week_day, count(*) AS flights FROM calendar_flights GROUP BY ALL
