"""Delay analyses exposed as named queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from skylag.delays import airports, carriers, extracts, routes, standard
from skylag.delays.correlation import compute_delay_correlations
from skylag.delays.study import DelayCube
from skylag.plans.workspace import new_scratch_path
from skylag.sources.sinks import Publisher
from skylag.sources.tables import (
    FlightTables,
    load_airports,
    load_carriers,
    load_flights,
)


def sfo_monthly_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean delay of late arrivals at SFO."""
    return standard.sfo_monthly_arrival_delay(_load_delay_cube(spark, data_dir))


def sfo_monthly_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean delay of late departures bound for SFO."""
    return standard.sfo_monthly_departure_delay(_load_delay_cube(spark, data_dir))


def ord_monthly_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean delay of late departures bound for ORD."""
    return standard.ord_monthly_departure_delay(_load_delay_cube(spark, data_dir))


def sfo_weekday_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean delay of late arrivals at SFO by weekday, Monday to Sunday."""
    return standard.sfo_weekday_arrival_delay(_load_delay_cube(spark, data_dir))


def carrier_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean delay of each carrier's late arrivals across all airports."""
    return standard.carrier_arrival_delay(_load_delay_cube(spark, data_dir))


def sfo_carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by mean arrival delay at SFO for flights that departed late."""
    return standard.sfo_carrier_ranking(_load_delay_cube(spark, data_dir))


def carrier_city_pair_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean delay of late arrivals by airline and city pair."""
    return standard.carrier_city_pair_delay(
        _load_delay_cube(spark, data_dir), load_airports(spark, data_dir)
    )


def least_delayed_city_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five airline and city pair combinations with the lowest mean late-arrival delay."""
    return _load_delay_cube(spark, data_dir).best_city_pairs(
        load_airports(spark, data_dir), "arrdelay", k=5, alias="average_arrival_delay"
    )


def east_coast_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean delay of late departures bound for the east coast."""
    return standard.east_coast_departure_delay(_load_delay_cube(spark, data_dir))


def east_coast_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean delay of late arrivals on the east coast."""
    return standard.east_coast_arrival_delay(_load_delay_cube(spark, data_dir))


def worst_routes_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most delayed routes per origin airport and year."""
    return routes.find_worst_routes_per_origin(FlightTables.load(spark, data_dir), k=10)


def route_delay_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay probability and mean delay for each route."""
    return routes.compute_delay_likelihood(load_flights(spark, data_dir))


def airport_monthly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly delays for each airport's outbound and inbound flights."""
    return airports.compute_monthly_profiles(
        load_flights(spark, data_dir), load_carriers(spark, data_dir)
    )


def best_month_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month with the lowest mean delay of late flights for each destination."""
    return airports.find_best_months(
        load_flights(spark, data_dir), load_carriers(spark, data_dir)
    )


def regional_delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up late arrivals from airports to cities, states and the whole network."""
    return airports.compute_regional_rollup(FlightTables.load(spark, data_dir))


def weekday_hour_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's departure punctuality by weekday and hour."""
    return airports.compute_weekly_pattern(load_flights(spark, data_dir))


def airport_disruption_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when an airport's mean delay was at least twice its trailing four-week baseline."""
    return airports.flag_disruption_days(load_flights(spark, data_dir))


def carrier_ranking_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers at each destination by mean delay of late arrivals."""
    flights = load_flights(spark, data_dir)
    return carriers.rank_carriers_per_airport(flights, load_carriers(spark, data_dir))


def carrier_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's monthly delays year over year."""
    return carriers.compare_year_over_year(load_flights(spark, data_dir))


def carrier_delay_against_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's mean arrival delay with competitors on the same routes and months."""
    return carriers.compare_with_competitors(load_flights(spark, data_dir))


def delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each carrier's yearly delay minutes by reported cause."""
    return carriers.compute_cause_shares(load_flights(spark, data_dir))


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cancellations, cancellation reasons and diversions by carrier and month."""
    return carriers.summarize_cancellations(load_flights(spark, data_dir))


def late_arrival_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all late arrivals enriched with human-readable names and labels."""
    return extracts.late_arrival_details(FlightTables.load(spark, data_dir))


def sort_late_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all late departures as files globally sorted by rank, longest delay first."""
    return extracts.export_late_departures(
        load_flights(spark, data_dir),
        load_carriers(spark, data_dir),
        Publisher(new_scratch_path(spark, "export")),
    )


def airport_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily departure delays between airports, on the same day and at a one-day lag."""
    return compute_delay_correlations(
        load_flights(spark, data_dir), load_airports(spark, data_dir)
    )


def _load_delay_cube(spark: SparkSession, data_dir: str) -> DelayCube:
    return DelayCube.of(load_flights(spark, data_dir), load_carriers(spark, data_dir))
