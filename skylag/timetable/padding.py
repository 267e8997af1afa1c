"""Schedule padding: the buffer that carriers add to scheduled flight durations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.columns import all_not_null
from skylag.operators.aggregates import lower_median
from skylag.operators.casts import cast_columns
from skylag.operators.filters import filter_on_computed_columns

_ROUTE_YEAR_KEY = ["year", "origin", "dest"]
_DURATION_COLUMNS = ["crselapsedtime", "actualelapsedtime"]


def schedule_padding(flights: DataFrame) -> DataFrame:
    """Compare scheduled durations with the route's median actual duration, per year and carrier.

    ``saved_by_padding`` counts the on-time arrivals that would have been late if scheduled at the
    median duration. Flights are pre-aggregated into histograms before the join with the medians.
    """
    non_null_flights = flights.filter(all_not_null(*_ROUTE_YEAR_KEY, "uniquecarrier"))
    valid_flights = filter_on_computed_columns(
        cast_columns(non_null_flights, dict.fromkeys(_DURATION_COLUMNS, "int")),
        [*_DURATION_COLUMNS, "arrdelay"],
        F.expr("crselapsedtime > 0 AND actualelapsedtime > 0 AND arrdelay IS NOT NULL"),
    )
    needed_minutes = F.expr(
        "if(arrdelay <= 0, bigint(crselapsedtime) + arrdelay, NULL) AS needed"
    )
    return (
        valid_flights.groupBy(*_ROUTE_YEAR_KEY, "uniquecarrier", needed_minutes)
        .agg(F.count("*").alias("count"), F.sum("crselapsedtime").alias("scheduled"))
        .join(
            lower_median(
                valid_flights, _ROUTE_YEAR_KEY, "actualelapsedtime", "typical"
            ),
            _ROUTE_YEAR_KEY,
        )
        .groupBy(*_ROUTE_YEAR_KEY, "uniquecarrier")
        .agg(
            F.expr("sum(count) AS flights"),
            F.expr("min(typical) AS typical_minutes"),
            F.expr("sum(scheduled - count * typical) / sum(count) AS mean_padding"),
            F.expr("sum(if(needed IS NULL, 0, count)) AS punctual_flights"),
            F.expr("sum(if(needed > typical, count, 0)) AS saved_by_padding"),
        )
    )
