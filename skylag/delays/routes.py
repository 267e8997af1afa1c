"""Delay metrics per directed route."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.columns import all_not_null, ascending
from skylag.functions.numbers import positive_or_null
from skylag.operators.aggregates import aggregate_mean
from skylag.operators.filters import filter_by_airports, filter_delayed
from skylag.operators.lookups import airport_lookup, carrier_code_lookup
from skylag.operators.ranking import top_k
from skylag.sources.tables import FlightTables


def find_most_delayed_routes(
    tables: FlightTables, origin: str, k: int = 10
) -> DataFrame:
    """Find the top ``k`` routes from ``origin`` by mean late-arrival delay, with ``position``."""
    origin_tables = tables.with_flights(
        filter_by_airports(tables.flights, origin, "origin")
    )
    return top_k(
        _compute_route_mean_delays(origin_tables), _worst_first_order(), k
    ).drop("late_flights")


def find_worst_routes_per_origin(tables: FlightTables, k: int = 10) -> DataFrame:
    """Compute ``find_most_delayed_routes`` for every origin and year in a single pass."""
    filtered_tables = tables.with_flights(
        tables.flights.filter(all_not_null("year", "origin"))
    )
    return top_k(
        _compute_route_mean_delays(filtered_tables, ["year"]),
        _worst_first_order(),
        k,
        within=["year", "src"],
    )


def compute_delay_likelihood(
    flights: DataFrame, significant_minutes: int = 15
) -> DataFrame:
    """Compute each route's late-arrival rates and its mean delay, overall and when late."""
    positive_delay = positive_or_null("arrdelay")
    is_significant = F.col("arrdelay") >= significant_minutes
    arrival_count = F.count("arrdelay")
    return (
        flights.filter(all_not_null("origin", "dest"))
        .groupBy("origin", "dest")
        .agg(
            arrival_count.alias("flights"),
            F.try_divide(F.count(positive_delay), arrival_count).alias("late_share"),
            F.try_divide(F.count_if(is_significant), arrival_count).alias(
                "significant_share"
            ),
            F.avg("arrdelay").alias("mean_delay"),
            F.avg(positive_delay).alias("mean_when_late"),
        )
        .filter(F.col("flights") > 0)
    )


def _compute_route_mean_delays(
    tables: FlightTables, period_cols: Sequence[str] = ()
) -> DataFrame:
    late_arrivals = filter_delayed(tables.flights, "arrdelay").withColumnsRenamed(
        {"origin": "src", "dest": "dst"}
    )
    return aggregate_mean(
        late_arrivals,
        [*period_cols, "src", "dst", "dst_city"],
        "arrdelay",
        "average_arrival_delay",
        through=[
            carrier_code_lookup(tables.carriers),
            airport_lookup(tables.airports, "dst", "city"),
        ],
        count_as="late_flights",
    )


def _worst_first_order() -> list[Column]:
    return [F.desc("average_arrival_delay"), *ascending("dst", "dst_city")]
