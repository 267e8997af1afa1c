"""Delay profiles computed across all airports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.functions.calendar import (
    hour_of_day,
    is_valid_month,
    is_valid_time,
    month_label,
    weekday_label,
)
from skylag.functions.columns import all_not_null, ascending
from skylag.functions.numbers import positive_or_null
from skylag.operators.aggregates import aggregate_totals
from skylag.operators.filters import filter_valid_dates, filter_delayed
from skylag.operators.lookups import airport_lookup, carrier_code_lookup
from skylag.operators.ranking import top_k
from skylag.schema import DELAY_MEASURES
from skylag.sources.tables import FlightTables

_DELAY_TOTAL_COLUMNS = (
    "arrdelay_flights",
    "arrdelay_minutes",
    "depdelay_flights",
    "depdelay_minutes",
)


def compute_monthly_profiles(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Aggregate late arrivals and departures by airport, month and ``side`` (origin or dest)."""
    by_route = _aggregate_late_flights(
        flights, ["origin", "dest", "month", "uniquecarrier"]
    )
    unpivoted_airports = F.expr(
        "stack(2, 'origin', origin, 'dest', dest) AS (side, airport)"
    )
    by_side = by_route.select(
        unpivoted_airports, "month", "uniquecarrier", *_DELAY_TOTAL_COLUMNS
    )
    keys = ["side", "airport", "month"]
    return _aggregate_for_known_carriers(
        by_side.filter(all_not_null("airport")), keys, carriers
    ).select(
        *keys,
        F.col("arrdelay_flights").alias("late_arrivals"),
        F.try_divide("arrdelay_minutes", "arrdelay_flights").alias("average_arr_delay"),
        F.col("depdelay_flights").alias("late_departures"),
        F.try_divide("depdelay_minutes", "depdelay_flights").alias("average_dep_delay"),
    )


def find_best_months(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Find the month with the lowest mean delay of late flights per destination and ``measure``."""
    valid_flights = flights.filter(all_not_null("dest") & is_valid_month())
    by_carrier = _aggregate_late_flights(
        valid_flights, ["dest", "month", "uniquecarrier"]
    )
    unpivoted_measures = F.expr(
        """stack(2, 'arrdelay', arrdelay_flights, arrdelay_minutes,
                    'depdelay', depdelay_flights, depdelay_minutes)
           AS (measure, late_flights, minutes)"""
    )
    monthly_means = (
        _aggregate_for_known_carriers(by_carrier, ["dest", "month"], carriers)
        .select("dest", "month", unpivoted_measures)
        .filter(F.col("late_flights") > 0)
        .withColumn("average_delay", F.try_divide("minutes", "late_flights"))
    )
    best_months = top_k(
        monthly_means,
        ascending("average_delay", "month"),
        1,
        within=["dest", "measure"],
    )
    month_name = month_label().alias("month_name")
    return best_months.select(
        "dest", "measure", "month", month_name, "average_delay", "late_flights"
    )


def compute_regional_rollup(tables: FlightTables) -> DataFrame:
    """Roll up late arrivals by destination, city, state and grand total.

    ``grain`` distinguishes subtotal rows from groups whose state or city is actually null.
    """
    lookups = [
        carrier_code_lookup(tables.carriers),
        airport_lookup(tables.airports, "dest", "state", "city"),
    ]
    aggregations = {"flights": F.count("*"), "minutes": F.sum("arrdelay")}
    by_airport = aggregate_totals(
        filter_delayed(tables.flights, "arrdelay"),
        ["dest_state", "dest_city", "dest"],
        aggregations,
        lookups,
    ).withColumnsRenamed({"dest_state": "state", "dest_city": "city"})
    grain = (
        F.when(F.grouping("state") == 1, "all")
        .when(F.grouping("city") == 1, "state")
        .when(F.grouping("dest") == 1, "city")
        .otherwise("airport")
    )
    rolled_up = by_airport.rollup("state", "city", "dest").agg(
        grain.alias("grain"),
        F.sum("flights").alias("late_flights"),
        (F.sum("minutes") / F.sum("flights")).alias("average_arrival_delay"),
    )
    return rolled_up.select(
        "grain", "state", "city", "dest", "late_flights", "average_arrival_delay"
    )


def compute_weekly_pattern(flights: DataFrame) -> DataFrame:
    """Compute the rate and mean delay of late departures by origin, weekday and scheduled hour."""
    valid_flights = flights.filter(
        F.col("dayofweek").between(1, 7)
        & is_valid_time("crsdeptime")
        & all_not_null("origin", "depdelay")
    )
    positive_delay = positive_or_null("depdelay")
    hourly_stats = valid_flights.groupBy(
        "origin", "dayofweek", hour_of_day("crsdeptime").alias("dep_hour")
    ).agg(
        F.count("*").alias("flights"),
        (F.count(positive_delay) / F.count("*")).alias("late_share"),
        F.avg(positive_delay).alias("mean_when_late"),
    )
    week_day = weekday_label().alias("week_day")
    return hourly_stats.select(
        "origin",
        "dayofweek",
        week_day,
        "dep_hour",
        "flights",
        "late_share",
        "mean_when_late",
    )


def flag_disruption_days(
    flights: DataFrame, *, baseline_days: int = 28, min_delay: int = 15, factor: int = 2
) -> DataFrame:
    """Compare each origin's daily mean departure delay with its trailing ``baseline_days`` mean.

    Early departures count as 0. A day is ``disrupted`` if its mean is at least ``min_delay`` and
    at least ``factor`` times the baseline. Comparisons are cross-multiplied to keep them exact.
    """
    daily_totals = (
        filter_valid_dates(flights.filter(all_not_null("origin", "depdelay")))
        .groupBy("origin", "flight_date")
        .agg(
            F.count("*").alias("flights"),
            F.sum(F.greatest("depdelay", F.lit(0))).alias("minutes"),
        )
    )
    baseline_window = (
        Window.partitionBy("origin")
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(-baseline_days, -1)
    )
    with_baseline = daily_totals.withColumns(
        {
            "earlier_flights": F.sum("flights").over(baseline_window),
            "earlier_minutes": F.sum("minutes").over(baseline_window),
        }
    )
    meets_min_delay = F.col("minutes") >= F.col("flights") * min_delay
    meets_baseline_factor = (
        F.col("minutes").cast("decimal(19)") * F.col("earlier_flights")
        >= F.col("earlier_minutes").cast("decimal(19)") * F.col("flights") * factor
    )
    return with_baseline.select(
        "origin",
        "flight_date",
        "flights",
        F.try_divide("minutes", "flights").alias("mean_delay"),
        F.try_divide("earlier_minutes", "earlier_flights").alias("baseline"),
        F.coalesce(meets_min_delay & meets_baseline_factor, F.lit(False)).alias(
            "disrupted"
        ),
    )


def _aggregate_late_flights(flights: DataFrame, keys: list[str]) -> DataFrame:
    """Total late flights and delay minutes for both measures, dropping groups with no delays."""
    aggregations = {}
    for measure in DELAY_MEASURES:
        aggregations[f"{measure}_flights"] = F.count(positive_or_null(measure))
        aggregations[f"{measure}_minutes"] = F.sum(positive_or_null(measure))
    return aggregate_totals(flights, keys, aggregations).filter(
        "arrdelay_flights > 0 OR depdelay_flights > 0"
    )


def _aggregate_for_known_carriers(
    late_totals: DataFrame, keys: list[str], carriers: DataFrame
) -> DataFrame:
    sums = {name: F.sum(name) for name in _DELAY_TOTAL_COLUMNS}
    return aggregate_totals(late_totals, keys, sums, [carrier_code_lookup(carriers)])
