SELECT origin, dayofweek, week_day, departure_minute // 60 AS dep_hour, count(*) AS flights,
       avg(CAST(depdelay > 0 AS INTEGER)) AS late_share,
       avg(depdelay) FILTER (depdelay > 0) AS mean_when_late
FROM calendar_flights
WHERE origin IS NOT NULL AND depdelay IS NOT NULL
  AND week_day IS NOT NULL AND departure_minute IS NOT NULL
GROUP BY ALL
