"""Streaming file sources with explicit schemas.

``options`` are passed to Spark's file source. For example, ``maxFilesPerTrigger`` or
``maxBytesPerTrigger`` limits the size of a micro-batch.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from skylag.operators.casts import normalize_flights
from skylag.schema import FLIGHT_UPDATES, RAW_FLIGHTS, to_ddl


def flight_feed(spark: SparkSession, inbox: str, **options: str) -> DataFrame:
    """Stream and normalize raw flights from Parquet files at any depth under ``inbox``."""
    return normalize_flights(_read_parquet_stream(spark, inbox, RAW_FLIGHTS, options))


def update_feed(spark: SparkSession, inbox: str, **options: str) -> DataFrame:
    """Stream raw corrections from Parquet files at any depth under ``inbox``."""
    return _read_parquet_stream(spark, inbox, FLIGHT_UPDATES, options)


def _read_parquet_stream(
    spark: SparkSession,
    inbox: str,
    columns: Mapping[str, str],
    options: Mapping[str, str],
) -> DataFrame:
    reader = spark.readStream.schema(to_ddl(columns)).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(inbox)
