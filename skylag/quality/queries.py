"""Data quality jobs exposed as named queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from skylag.plans.workspace import new_scratch_path
from skylag.quality import audits
from skylag.quality.record_checks import validate_records
from skylag.sources.sinks import Publisher
from skylag.sources.tables import FlightTables, load_raw_flights


def distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw flight records and count the occurrences of each."""
    return audits.deduplicate_with_counts(load_raw_flights(spark, data_dir))


def profile_number_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how many values in each numeric string column parse as integers."""
    return audits.profile_number_cells(load_raw_flights(spark, data_dir))


def audit_lookup_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carrier and airport codes that are missing or duplicated in the lookup tables."""
    return audits.audit_lookup_codes(FlightTables.load(spark, data_dir))


def check_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid flight records and count them per carrier."""
    publisher = Publisher(new_scratch_path(spark, "record-checks"))
    return validate_records(load_raw_flights(spark, data_dir), publisher)
