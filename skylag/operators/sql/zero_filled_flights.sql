SELECT * REPLACE (
    coalesce(year, 0) AS year,
    coalesce(month, 0) AS month,
    coalesce(dayofmonth, 0) AS dayofmonth,
    coalesce(dayofweek, 0) AS dayofweek,
    coalesce(crsdeptime, 0) AS crsdeptime,
    coalesce(crsarrtime, 0) AS crsarrtime,
    coalesce(flightnum, 0) AS flightnum,
    coalesce(arrdelay, 0) AS arrdelay,
    coalesce(depdelay, 0) AS depdelay,
    coalesce(cancelled, 0) AS cancelled,
    coalesce(diverted, 0) AS diverted,
    coalesce(carrierdelay, 0) AS carrierdelay,
    coalesce(weatherdelay, 0) AS weatherdelay,
    coalesce(nasdelay, 0) AS nasdelay,
    coalesce(securitydelay, 0) AS securitydelay,
    coalesce(lateaircraftdelay, 0) AS lateaircraftdelay
)
FROM typed_flights
