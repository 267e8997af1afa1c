"""Load the input tables from a directory of ``<table>.parquet`` files or subdirectories."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from skylag import schema
from skylag.operators.casts import normalize_flights
from skylag.operators.filters import filter_by_year


@dataclass(frozen=True)
class FlightTables:
    """Typed flights with the carrier and airport lookup tables."""

    flights: DataFrame
    carriers: DataFrame
    airports: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> FlightTables:
        """Load the flights, carriers and airports tables from ``data_dir``."""
        return cls(
            load_flights(spark, data_dir),
            load_carriers(spark, data_dir),
            load_airports(spark, data_dir),
        )

    def with_flights(self, flights: DataFrame) -> FlightTables:
        """Return a copy with the flights table replaced."""
        return replace(self, flights=flights)

    def for_year(self, year: int) -> FlightTables:
        """Return a copy with the flights filtered to ``year``."""
        return self.with_flights(filter_by_year(self.flights, year))


def load_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw flights, with the month and delay columns still as strings."""
    return _load_table(spark, data_dir, "flights", schema.RAW_FLIGHTS)


def load_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flights with the month and delay columns cast to integers."""
    return normalize_flights(load_raw_flights(spark, data_dir))


def load_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load carrier codes and names."""
    return _load_table(spark, data_dir, "carriers", schema.CARRIERS)


def load_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load airport codes, names and locations."""
    return _load_table(spark, data_dir, "airports", schema.AIRPORTS)


def load_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw corrections to flight records."""
    return _load_table(spark, data_dir, "flight_updates", schema.FLIGHT_UPDATES)


def empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return a DataFrame with the given columns that the optimizer knows to be empty."""
    null_exprs = [
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in columns.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _load_table(
    spark: SparkSession, data_dir: str, table_name: str, columns: Mapping[str, str]
) -> DataFrame:
    return spark.read.schema(schema.to_ddl(columns)).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
