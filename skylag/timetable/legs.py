"""Scheduled departure times and legs derived from flight records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.calendar import MINUTES_PER_DAY, is_valid_time, minute_of_day
from skylag.functions.columns import all_not_null
from skylag.operators.casts import cast_columns
from skylag.operators.filters import filter_valid_dates, filter_on_computed_columns


def with_scheduled_departure(
    flights: DataFrame, positive: str | None = None
) -> DataFrame:
    """Keep flights with a valid date and departure time, and add ``scheduled`` in epoch minutes.

    If ``positive`` names a duration column, cast it to int and keep only rows where it is above zero.
    """
    valid_flights = flights.filter(is_valid_time("crsdeptime"))
    if positive:
        typed_flights = cast_columns(valid_flights, {positive: "int"})
        valid_flights = filter_on_computed_columns(
            typed_flights, [positive], F.col(positive) > 0
        )
    midnight = F.unix_date("flight_date").cast("bigint") * MINUTES_PER_DAY
    return filter_valid_dates(valid_flights).withColumn(
        "scheduled", midnight + minute_of_day("crsdeptime")
    )


def scheduled_legs(flights: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the non-cancelled flights that have a valid date, departure time and duration.

    ``leaves`` and ``lands`` are scheduled minutes since the start of ``flight_date``, with no time
    zone adjustment. ``lands`` may exceed one day. ``extra_columns`` names other columns to keep.
    """
    not_cancelled = ~F.col("cancelled").eqNullSafe(1)
    scheduled_flights = with_scheduled_departure(
        flights.filter(all_not_null("origin", "dest") & not_cancelled), "crselapsedtime"
    )
    departure_minute = minute_of_day("crsdeptime").cast("bigint")
    legs = scheduled_flights.withColumns(
        {
            "leaves": departure_minute,
            "lands": departure_minute + F.col("crselapsedtime"),
        }
    )
    route_columns = ["uniquecarrier", "origin", "dest"]
    return legs.select("flight_date", *route_columns, "leaves", "lands", *extra_columns)
