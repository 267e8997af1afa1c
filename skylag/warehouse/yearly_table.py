"""Typed flights stored as plain Parquet, partitioned by year."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.operators.casts import normalize_flights
from skylag.operators.filters import filter_by_year
from skylag.plans.sessions import changed_setting
from skylag.schema import TYPED_FLIGHTS, to_ddl

# A task keeps one file open per year it writes, and each file buffers one row group. If a task
# exceeds this limit, Spark falls back to sorting its remaining rows.
_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 64
_ROW_GROUP_BYTES = 16 * 2**20


@dataclass(frozen=True)
class YearlyFlightTable:
    """A table of typed flights that lets downstream jobs skip casting and prune years."""

    spark: SparkSession
    path: str

    def create(self, raw_flights_df: DataFrame) -> None:
        """Write all flights, including those with a null year. Fails if the table exists."""
        self._write(raw_flights_df, "errorifexists")

    def reload_year(self, raw_flights_df: DataFrame, year: int) -> None:
        """Overwrite one year's partition from ``raw_flights_df``, leaving other years untouched.

        The old files are deleted only after all new ones are written. If the input has no rows for
        that year, for example because it is wrong or empty, the existing partition is kept.
        """
        self._write(
            filter_by_year(raw_flights_df, year),
            "overwrite",
            partitionOverwriteMode="dynamic",
        )

    def read(self) -> DataFrame:
        """Read the stored flights."""
        return (
            self.spark.read.schema(to_ddl(TYPED_FLIGHTS))
            .parquet(self.path)
            .select(*TYPED_FLIGHTS)
        )

    def control_totals(self) -> DataFrame:
        """Return counts and delay sums per year and month, for reconciliation with the input."""
        return (
            self.read()
            .groupBy("year", "month")
            .agg(
                F.expr("count(*) AS flights"),
                F.expr("count(arrdelay) AS arrdelay_count"),
                F.expr("coalesce(sum(arrdelay), 0) AS arrdelay_sum"),
                F.expr("coalesce(sum(depdelay), 0) AS depdelay_sum"),
            )
        )

    def _write(self, raw_flights_df: DataFrame, mode: str, **options: str) -> None:
        """Write with concurrent file writers; by default each task would buffer and sort its rows."""
        writer = normalize_flights(raw_flights_df).write.mode(mode).options(**options)
        writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
            "year"
        )
        with changed_setting(
            raw_flights_df.sparkSession, _MAX_OPEN_FILES_SETTING, str(_MAX_OPEN_FILES)
        ):
            writer.parquet(self.path)
