"""Table maintenance jobs, exposed as named queries over a directory of Parquet tables.

Each job builds its table in the shared scratch directory and returns a result read from the
table's final state.
"""

from pyspark.sql import DataFrame, SparkSession

from skylag.plans.workspace import new_scratch_path
from skylag.presets import STUDY_YEAR
from skylag.sources.tables import (
    FlightTables,
    load_flights,
    load_raw_flights,
    load_updates,
)
from skylag.warehouse.corrected_flights import CorrectedFlights
from skylag.warehouse.delay_summary import CarrierDelaySummary
from skylag.warehouse.history import FlightHistory
from skylag.warehouse.mart import FlightMart
from skylag.warehouse.updates import receipt_period
from skylag.warehouse.yearly_table import YearlyFlightTable


def build_flight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed flights partitioned by year, reload 2008, and return the control totals."""
    raw_flights_df = load_raw_flights(spark, data_dir)
    table = YearlyFlightTable(spark, new_scratch_path(spark, "flights-by-year"))
    table.create(raw_flights_df)
    table.reload_year(raw_flights_df, STUDY_YEAR)
    return table.control_totals()


def merge_flight_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the flights and merge the correction feed into them twice, to simulate a retry."""
    table = CorrectedFlights(spark, new_scratch_path(spark, "corrected-flights"))
    table.create(load_flights(spark, data_dir))
    updates_df = load_updates(spark, data_dir)
    table.merge(updates_df)
    table.merge(updates_df)
    return table.read()


def refresh_delay_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each carrier's monthly delays, then apply the correction feed incrementally.

    The batches are applied in two runs, and the second run replays the last batch of the first.
    Each batch is a third of the feed and spans many months, so the table is partitioned by month.
    """
    path = new_scratch_path(spark, "carrier-delay-summary")
    CarrierDelaySummary(spark, path).create(load_flights(spark, data_dir), by_day=False)
    updates_df = load_updates(spark, data_dir)
    period = receipt_period(updates_df, periods=3)
    for run_batches in ((0, 1), (1, 2)):
        summary = CarrierDelaySummary(spark, path)
        for batch in run_batches:
            summary.apply(updates_df.filter(period == batch))
    return summary.read()


def flight_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of every flight, applying the feed in three batches with one replay."""
    history = FlightHistory(spark, new_scratch_path(spark, "flight-history"))
    history.create(load_flights(spark, data_dir))
    updates_df = load_updates(spark, data_dir)
    period = receipt_period(updates_df, periods=3)
    for batch in (0, 1, 1, 2):
        history.apply(updates_df.filter(period == batch))
    return history.read()


def publish_flight_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart with deduplicated dimensions and return quarterly delays between states."""
    mart = FlightMart(spark, new_scratch_path(spark, "flight-mart"))
    mart.publish(FlightTables.load(spark, data_dir))
    return mart.quarterly_delays()
