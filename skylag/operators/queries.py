"""Common extracts and summaries, one per operator, over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.calendar import month_label, weekday_label
from skylag.functions.columns import all_not_null, ascending
from skylag.operators.aggregates import aggregate_mean
from skylag.operators.casts import cast_columns, fill_missing, normalize_flights
from skylag.operators.filters import (
    filter_by_airports,
    filter_before_month,
    filter_delayed,
)
from skylag.operators.lookups import with_airport, with_carrier, with_cities
from skylag.operators.ranking import sort_with_salt, top_k
from skylag.presets import EAST_COAST, FOCUS_AIRPORT
from skylag.schema import CORE_COLUMNS, FLIGHT_KEY
from skylag.sources.tables import (
    load_airports,
    load_carriers,
    load_flights,
    load_raw_flights,
)

_MEASUREMENTS = (
    "actualelapsedtime",
    "crselapsedtime",
    "airtime",
    "taxiin",
    "taxiout",
    "distance",
)


def typed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights with the month and seven delay columns as integers, null if invalid."""
    return normalize_flights(load_raw_flights(spark, data_dir))


def zero_filled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``typed_flights`` with null integers set to 0, for tools that cannot handle nulls."""
    return fill_missing(load_raw_flights(spark, data_dir))


def typed_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's durations and distance as integers, null if not numeric."""
    measurements_df = load_flights(spark, data_dir).select(*FLIGHT_KEY, *_MEASUREMENTS)
    return cast_columns(measurements_df, dict.fromkeys(_MEASUREMENTS, "int"))


def flight_essentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the core flight columns: date, carrier, flight number, route and delays."""
    return load_flights(spark, data_dir).select(*CORE_COLUMNS)


def readable_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``flight_essentials`` with descriptive column names."""
    return flight_essentials(spark, data_dir).withColumnsRenamed(
        {
            "dayofmonth": "day_of_month",
            "dayofweek": "day_of_week",
            "uniquecarrier": "carrier",
            "flightnum": "flight_number",
            "dest": "destination",
            "arrdelay": "arrival_delay",
            "depdelay": "departure_delay",
        }
    )


def minutes_made_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the departure delay each flight recovered; negative if the delay increased."""
    recovered_minutes = F.col("depdelay").cast("bigint") - F.col("arrdelay")
    flights_df = flight_essentials(spark, data_dir)
    return flights_df.withColumn("minutes_made_up", recovered_minutes).drop("arrdelay")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights that arrived after their scheduled time."""
    return filter_delayed(flight_essentials(spark, data_dir), "arrdelay")


def sfo_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights to SFO."""
    return filter_by_airports(flight_essentials(spark, data_dir), FOCUS_AIRPORT)


def east_coast_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights to the six east coast airports."""
    return filter_by_airports(flight_essentials(spark, data_dir), EAST_COAST)


def late_flights_from_sfo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights from SFO that arrived late, excluding those to neighbouring SJC."""
    condition = "origin = 'SFO' AND dest != 'SJC' AND arrdelay > 0"
    return flight_essentials(spark, data_dir).filter(condition)


def flights_before_march(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights of any year with a month number below 3."""
    return filter_before_month(flight_essentials(spark, data_dir), 3)


def flights_with_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flights to the carrier lookup to add the airline name, dropping unmatched flights."""
    return with_carrier(
        flight_essentials(spark, data_dir), load_carriers(spark, data_dir)
    )


def flights_with_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join ``flights_with_airline`` to add the destination's name, city and state."""
    return with_airport(
        flights_with_airline(spark, data_dir), load_airports(spark, data_dir)
    )


def flights_with_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the origin and destination cities, dropping flights with an unmatched airport."""
    return with_cities(
        flight_essentials(spark, data_dir), load_airports(spark, data_dir)
    )


def carrier_route_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean arrival delay per carrier and route, including early arrivals."""
    keys = ["uniquecarrier", "origin", "dest"]
    return aggregate_mean(
        load_flights(spark, data_dir), keys, "arrdelay", "average_arrival_delay"
    )


def routes_flown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct routes of each carrier."""
    return (
        load_flights(spark, data_dir)
        .select("uniquecarrier", "origin", "dest")
        .distinct()
    )


def flights_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all flights by year, month and day, with nulls last."""
    date_order = ascending("year", "month", "dayofmonth")
    return sort_with_salt(flight_essentials(spark, data_dir), *date_order)


def longest_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 flights with the largest arrival delay."""
    arrived_df = flight_essentials(spark, data_dir).filter(all_not_null("arrdelay"))
    return top_k(arrived_df, [F.desc("arrdelay"), *ascending(*CORE_COLUMNS)], 20)


def biggest_head_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five flights that arrived furthest ahead of schedule."""
    arrived_df = flight_essentials(spark, data_dir).filter(all_not_null("arrdelay"))
    return top_k(arrived_df, ascending("arrdelay", *CORE_COLUMNS), 5)


def flights_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per month and add the month name, which is null for an invalid month."""
    by_month = load_flights(spark, data_dir).groupBy("month")
    return by_month.agg(
        month_label().alias("month_name"), F.count("*").alias("flights")
    )


def flights_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per weekday and add the day name, which is null for an invalid weekday."""
    by_weekday = load_flights(spark, data_dir).groupBy("dayofweek")
    return by_weekday.agg(
        weekday_label().alias("week_day"), F.count("*").alias("flights")
    )
