"""Readers for the carrier and airport lookup CSV files.

Quotes inside quoted fields are escaped by doubling; backslash is not an escape character. Empty and
missing fields are null, extra fields are ignored and ``NA`` is kept as a string.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag import schema
from skylag.functions.csv_lines import split_fields
from skylag.operators.casts import unpack_fields
from skylag.sources.inbox import EMPTY_FILE_REASON, Inbox, group_headers_by_layout
from skylag.sources.tables import empty_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LookupScan:
    """The ``rows`` read from valid lookup files, with rejection reasons by file in ``refused``."""

    rows: DataFrame
    refused: Mapping[str, str]

    def complete(self) -> DataFrame:
        """Return the rows, or raise if a file was rejected, since joins would then drop flights."""
        for name, reason in self.refused.items():
            raise ValueError(f"cannot use the lookup file {name}: {reason}")
        return self.rows


def read_carriers(spark: SparkSession, location: str, pattern: str = "*") -> DataFrame:
    """Read ``code`` and ``description`` from the first two fields, skipping the header."""
    return _read_by_position(spark, location, pattern, schema.CARRIERS)


def read_airports(spark: SparkSession, location: str, pattern: str = "*") -> DataFrame:
    """Read ``iata``, name, city, state and coordinates by position, skipping the header."""
    return _read_by_position(spark, location, pattern, schema.AIRPORTS)


def read_carriers_by_header(
    spark: SparkSession, location: str, null_value: str = ""
) -> LookupScan:
    """Read ``code`` and ``description`` by case-insensitive match on each file's header."""
    return _read_by_name(spark, location, schema.CARRIERS, (), null_value)


def read_airports_by_header(
    spark: SparkSession, location: str, null_value: str = ""
) -> LookupScan:
    """Read the airport columns by name from each file's header. The coordinates are optional."""
    return _read_by_name(spark, location, schema.AIRPORTS, ("lat", "lon"), null_value)


def _read_by_position(
    spark: SparkSession, location: str, pattern: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read fields by position, skipping empty or space-only lines. Repeated headers are data."""
    inbox, batch_dfs = Inbox(spark, location), []
    for file_names in inbox.lots(pattern):
        headers, errors = inbox.headers(file_names, ())
        batch_dfs.append(
            LookupScan(
                inbox.marked_lines(headers), _exclude_empty_files(errors)
            ).complete()
        )
    if not batch_dfs:
        return empty_table(spark, columns)
    lines = reduce(DataFrame.union, batch_dfs).filter(F.trim("line_text") != "")
    headers = lines.filter("is_header")
    records = lines.filter("NOT is_header").union(headers.exceptAll(headers.distinct()))
    fields = records.select(
        split_fields(F.col("line_text"), len(columns)).alias("fields")
    )
    return unpack_fields(fields, range(len(columns)), columns)


def _read_by_name(
    spark: SparkSession,
    location: str,
    columns: Mapping[str, str],
    optional_columns: Sequence[str],
    null_value: str,
) -> LookupScan:
    """Read fields by header name, in multiline mode so quoted fields can contain line breaks."""
    inbox = Inbox(spark, location)
    dfs = []
    rejected_files = {}
    for file_names in inbox.lots():
        headers, errors = inbox.headers(file_names, list(columns))
        rejected_files |= _exclude_empty_files(errors)
        for layout, names in group_headers_by_layout(headers).items():
            missing_columns = [
                c
                for c, index in zip(columns, layout)
                if index < 0 and c not in optional_columns
            ]
            paths = {
                name: None if missing_columns else inbox.scan_path(name)
                for name in names
            }
            reason = (
                f"no column {', '.join(missing_columns)}"
                if missing_columns
                else "Spark cannot open this name"
            )
            rejected_files |= {name: reason for name, path in paths.items() if not path}
            if any(paths.values()):
                string_schema = ", ".join(
                    f"field_{index} string" for index in range(max(layout) + 1)
                )
                reader = spark.read.schema(string_schema).options(
                    header=True, multiLine=True, escape='"'
                )
                raw_df = reader.csv(
                    list(filter(None, paths.values())), nullValue=null_value
                )
                fields = raw_df.select(F.array(*raw_df.columns).alias("fields"))
                dfs.append(unpack_fields(fields, layout, columns, null_value))
    for name, reason in rejected_files.items():
        logger.warning("refused %s: %s", name, reason)
    return LookupScan(
        reduce(DataFrame.union, dfs or [empty_table(spark, columns)]), rejected_files
    )


def _exclude_empty_files(errors: Mapping[str, str]) -> dict[str, str]:
    """Drop errors for empty files, such as ``_SUCCESS`` markers, since no lookup rows are lost."""
    return {
        name: reason for name, reason in errors.items() if reason != EMPTY_FILE_REASON
    }
