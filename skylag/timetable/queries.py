"""Named queries that run the timetable analyses on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from skylag.plans.workspace import new_scratch_path
from skylag.presets import MAIN_HUB
from skylag.sources.sinks import Publisher
from skylag.sources.tables import load_flights
from skylag.timetable import ground, hubs, journeys, padding
from skylag.timetable.delay_chains import find_delay_chains
from skylag.timetable.fleet import run_fleet_report


def aircraft_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequences of an aircraft's flights through which a delay propagated."""
    return find_delay_chains(load_flights(spark, data_dir))


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest arrival from ORD per airport and day, using at most three legs."""
    return journeys.earliest_arrivals(
        load_flights(spark, data_dir), MAIN_HUB, max_legs=3
    )


def hub_connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scheduled connections between arrivals and departures per airport and carrier."""
    return hubs.connection_counts(load_flights(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of scheduled connections missed due to delays, per airport and carrier."""
    return hubs.missed_connections(load_flights(spark, data_dir))


def rebook_cancelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next flight on the same route and the wait time for each cancelled flight."""
    return ground.find_rebookings(load_flights(spark, data_dir))


def departure_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean taxi-out time per airport and departure queue length."""
    return ground.departure_queues(load_flights(spark, data_dir))


def schedule_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's schedule padding and the on-time arrivals attributable to it."""
    return padding.schedule_padding(load_flights(spark, data_dir))


def fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's utilization, turnaround time and gaps in its flight history."""
    return run_fleet_report(
        load_flights(spark, data_dir), Publisher(new_scratch_path(spark, "fleet"))
    )
