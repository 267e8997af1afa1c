"""Distributions and counts whose shuffle size does not grow with the number of flights."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.functions.columns import all_not_null
from skylag.operators.filters import filter_delayed
from skylag.plans.lineage import checkpoint


def compute_delay_percentiles(
    flights: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute arrival delay percentiles per destination and carrier, as ``p50``, ``p90``, etc.

    Uses the nearest-rank method: the lowest delay whose cumulative share of flights reaches the
    percentage. Delays are whole minutes, so a histogram is no larger than a quantile sketch and
    gives exact results.
    """
    group_keys = ["dest", "uniquecarrier"]
    histogram = (
        flights.filter(all_not_null(*group_keys, "arrdelay"))
        .groupBy(*group_keys, "arrdelay")
        .count()
    )
    running_window = Window.partitionBy(*group_keys).orderBy("arrdelay")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "within": F.sum("count").over(running_window),
            "flights": F.sum("count").over(group_window),
        }
    )
    percentiles = [
        F.expr(
            f"min(if(within * 100 >= flights * {percent:d}, arrdelay, NULL)) AS p{percent}"
        )
        for percent in percents
    ]
    return cumulative.groupBy(*group_keys, "flights").agg(*percentiles)


def estimate_distinct_services(flights: DataFrame, sketch_bits: int = 12) -> DataFrame:
    """Return exact ``flights`` and approximate distinct ``services`` and ``aircraft`` per origin.

    Hashes are bucketed into ``2 ** sketch_bits`` registers, each storing its minimum and maximum.
    No other hash falls outside a register's min-max interval, so the estimate is the number of
    retained hashes divided by the fraction of the hash space outside those intervals. Small counts
    are nearly exact, large ones have a standard error of 1.1% by default, and the estimate is
    unaffected by row order or duplicates. Registers are fixed-width rows, so Spark aggregates them
    without sorting.
    """
    service_hash = F.xxhash64("dest", F.isnull("dest"), "uniquecarrier", "flightnum")
    aircraft_hash = F.when(~F.col("tailnum").isin("", "NA"), F.xxhash64("tailnum"))
    high_bits = F.shiftright("col", 32)
    registers = (
        flights.filter(all_not_null("origin"))
        .select("origin", F.posexplode(F.array(service_hash, aircraft_hash)))
        .groupBy("origin", "pos", F.col("col").bitwiseAND(2**sketch_bits - 1))
        .agg(
            F.count("*").alias("count"),
            (F.max(high_bits) - F.min(high_bits)).alias("hidden"),
        )
    )

    def estimate_cardinality(sketch_index: int) -> Column:
        hash_span = F.when(F.col("pos") == sketch_index, F.col("hidden"))
        retained_count = F.count(hash_span) + F.count_if(hash_span > 0)
        sampled_fraction = 1 - F.coalesce(F.sum(hash_span), F.lit(0)) / 2 ** (
            32 + sketch_bits
        )
        return F.round(retained_count / sampled_fraction).cast("bigint")

    return registers.groupBy("origin").agg(
        F.expr("sum(if(pos = 0, count, 0)) AS flights"),
        estimate_cardinality(0).alias("services"),
        estimate_cardinality(1).alias("aircraft"),
    )


def find_frequent_late_routes(flights: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the routes that each account for at least ``1 / one_in`` of all late arrivals.

    Route cardinality is low enough for each task to count every route, so the counts are exact.
    """
    late_arrivals = filter_delayed(
        flights.filter(all_not_null("origin", "dest")), "arrdelay"
    )
    route_counts = checkpoint(
        late_arrivals.groupBy("origin", "dest").agg(F.count("*").alias("late_flights")),
        total=F.sum("late_flights"),
    )
    return route_counts.frame.filter(
        F.col("late_flights") * one_in >= route_counts.metrics["total"]
    )
