SELECT month, month_name, count(*) AS flights FROM calendar_flights GROUP BY ALL
