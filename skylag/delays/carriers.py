"""Carrier performance compared across competitors and over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.functions.calendar import is_valid_month
from skylag.functions.columns import all_not_null, ascending
from skylag.functions.numbers import positive_or_null
from skylag.operators.aggregates import aggregate_mean
from skylag.operators.filters import filter_delayed
from skylag.operators.lookups import carrier_name_lookup
from skylag.operators.ranking import add_row_number
from skylag.schema import DELAY_CAUSES

# Maps cancellationcode values to cancellation reasons.
CANCELLATION_REASONS = {
    "A": "carrier",
    "B": "weather",
    "C": "air_system",
    "D": "security",
}


def rank_carriers_per_airport(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Rank carriers within each destination by mean delay of late arrivals, lowest first."""
    mean_delays = aggregate_mean(
        filter_delayed(flights.filter(all_not_null("dest")), "arrdelay"),
        ["dest", "uniquecarrier", "airline_name"],
        "arrdelay",
        "average_arrival_delay",
        through=[carrier_name_lookup(carriers)],
        count_as="late_flights",
    )
    sort_order = ascending("average_arrival_delay", "uniquecarrier", "airline_name")
    return add_row_number(mean_delays, sort_order, within=["dest"])


def compare_year_over_year(flights: DataFrame) -> DataFrame:
    """Compare each carrier's monthly mean delay of late arrivals year over year."""
    valid_flights = flights.filter(all_not_null("uniquecarrier", "year"))
    monthly_means = aggregate_mean(
        filter_delayed(valid_flights, "arrdelay").filter(is_valid_month()),
        ["uniquecarrier", "year", "month"],
        "arrdelay",
        "average_arrival_delay",
        count_as="late_flights",
    )
    previous_year_window = (
        Window.partitionBy("uniquecarrier", "month")
        .orderBy(F.col("year").cast("bigint"))
        .rangeBetween(-1, -1)
    )
    return monthly_means.withColumn(
        "previous_average", F.max("average_arrival_delay").over(previous_year_window)
    ).withColumn(
        "delay_ratio", F.try_divide("average_arrival_delay", "previous_average")
    )


def compare_with_competitors(flights: DataFrame) -> DataFrame:
    """Compare each carrier's mean arrival delay with competitors on the same routes and months.

    The benchmark is a leave-one-out mean, computed from the market totals minus the carrier's own,
    which avoids a self-join. Flights in markets with no competitor are excluded.
    """
    market_keys = ["origin", "dest", "year", "month"]
    carrier_totals = (
        flights.filter(
            all_not_null("uniquecarrier", "origin", "dest", "year") & is_valid_month()
        )
        .groupBy(*market_keys, "uniquecarrier")
        .agg(F.count("arrdelay").alias("flights"), F.sum("arrdelay").alias("minutes"))
        .filter(F.col("flights") > 0)
    )
    market_window = Window.partitionBy(*market_keys)
    benchmark = F.try_divide(
        F.sum("minutes").over(market_window) - F.col("minutes"),
        F.sum("flights").over(market_window) - F.col("flights"),
    )
    return (
        carrier_totals.withColumn("benchmark", benchmark)
        .filter(all_not_null("benchmark"))
        .groupBy("uniquecarrier")
        .agg(
            F.sum("flights").alias("compared_flights"),
            F.expr("sum(minutes) / sum(flights) AS own_mean"),
            F.expr("sum(benchmark * flights) / sum(flights) AS rival_mean"),
        )
    )


def compute_cause_shares(flights: DataFrame) -> DataFrame:
    """Break down each carrier's yearly delay minutes by reported cause."""
    cause_structs = [
        F.struct(
            F.lit(cause).alias("cause"),
            F.count(positive_or_null(cause)).alias("flights"),
            F.sum(positive_or_null(cause)).alias("minutes"),
        )
        for cause in DELAY_CAUSES
    ]
    total_minutes = F.expr(
        "aggregate(causes.minutes, 0L, (total, part) -> total + nvl(part, 0))"
    )
    return (
        flights.groupBy("uniquecarrier", "year")
        .agg(F.array(*cause_structs).alias("causes"))
        .select(
            "uniquecarrier",
            "year",
            F.inline("causes"),
            total_minutes.alias("all_minutes"),
        )
        .filter(F.col("flights") > 0)
        .withColumn("share", F.try_divide("minutes", "all_minutes"))
        .drop("all_minutes")
    )


def summarize_cancellations(flights: DataFrame) -> DataFrame:
    """Count cancelled and diverted flights, which delay averages omit, per carrier and month."""
    is_cancelled = F.col("cancelled") == 1
    counts_by_reason = {
        f"by_{reason}": F.count_if(is_cancelled & (F.col("cancellationcode") == code))
        for code, reason in CANCELLATION_REASONS.items()
    }
    return flights.groupBy("uniquecarrier", "year", "month").agg(
        F.count("*").alias("flights"),
        F.count_if(is_cancelled).alias("cancelled_flights"),
        F.count_if(F.col("diverted") == 1).alias("diverted_flights"),
        (F.count_if(is_cancelled) / F.count("*")).alias("cancelled_share"),
        *(count.alias(name) for name, count in counts_by_reason.items()),
        (F.count_if(is_cancelled) - sum(counts_by_reason.values())).alias("by_unknown"),
    )
