"""Header-aware readers for flight CSV files.

Spark's CSV reader maps columns by position for all files in a glob, so a file with reordered
columns is silently misread. This module groups files by header layout and scans each group
separately. Blank lines and repeated headers are skipped, and all remaining lines become rows:
missing fields are null, extra fields are ignored, and ``NA`` is preserved in string columns.
Files that yield no rows because they are empty, unreadable or rejected are logged with the reason.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.columns import prevent_filter_pushdown
from skylag.functions.csv_lines import is_well_quoted, split_fields
from skylag.functions.numbers import TYPE_WIDENING_ORDER, type_rank
from skylag.operators.casts import infer_number_types, unpack_fields
from skylag.schema import TYPED_FLIGHTS
from skylag.sources.inbox import (
    HeaderSummary,
    Inbox,
    group_headers_by_layout,
    is_record,
)
from skylag.sources.tables import empty_table

logger = logging.getLogger(__name__)

STANDARD_COLUMNS = tuple(TYPED_FLIGHTS)
NON_STANDARD_HEADER_REASON = "not the standard header"

_MAX_COLUMNS = 1000
_MAX_NAME_LENGTH = 256


@dataclass(frozen=True)
class FlightScan:
    """The ``flights`` read, the number of ``files`` read, and the reason per ``refused`` file."""

    flights: DataFrame
    files: int
    refused: Mapping[str, str]


def read_standard_files(
    spark: SparkSession,
    location: str,
    pattern: str = "*.csv",
    *,
    infer_types: bool = False,
) -> FlightScan:
    """Read flights from the matching files that have the standard header, adding ``file_name``.

    With ``infer_types``, an extra pass infers the column types from the data instead of using the
    declared schema; a single ``NA`` then makes a column a string.
    """
    file_batches = _FileBatches(
        spark, location, pattern, STANDARD_COLUMNS, standard_only=True
    )
    file_batches.log_refused()
    if not infer_types:
        return file_batches.read(TYPED_FLIGHTS)
    untyped_df = file_batches.read(dict.fromkeys(STANDARD_COLUMNS, "string")).flights
    return file_batches.read(infer_number_types(untyped_df, STANDARD_COLUMNS))


def read_by_header(
    spark: SparkSession,
    location: str,
    pattern: str = "*.csv",
    *,
    columns: Sequence[str] = STANDARD_COLUMNS,
    null_text: str = "",
    further_columns: bool = False,
    infer_types: bool = False,
) -> FlightScan:
    """Read and cast ``columns`` from the matching files, resolving them by each file's header.

    Names match case-insensitively and in any order. Missing columns are null, and the first
    occurrence of a duplicate name is used. Fields equal to ``null_text`` are null.

    ``further_columns`` adds any columns beyond the 29 standard ones, with lowercase names and
    inferred types. ``infer_types`` also infers the types of the standard columns. Either option
    requires an extra pass.
    """
    schema = {name: TYPED_FLIGHTS[name] for name in columns}
    if further_columns or infer_types:
        inferred_schema = _FileBatches(
            spark, location, pattern, STANDARD_COLUMNS
        ).column_types(null_text)
        for name, sql_type in inferred_schema.items():
            if (infer_types and name in columns) or (
                further_columns and name not in TYPED_FLIGHTS
            ):
                schema[name] = sql_type
    file_batches = _FileBatches(spark, location, pattern, list(schema))
    file_batches.log_refused()
    return file_batches.read(schema, null_text)


def read_year(spark: SparkSession, location: str, year: int, **options) -> FlightScan:
    """Read the files named ``<year>.csv`` with ``read_by_header``. No other file is opened.

    Selection is by file name only, so rows from other years in those files are kept.
    """
    return read_by_header(spark, location, f"{year}.csv", **options)


def infer_file_schemas(
    spark: SparkSession, location: str, pattern: str = "*.csv"
) -> DataFrame:
    """List each file's columns by ``position``, with their ``inferred_type`` and ``filled_cells``.

    The first line is always treated as the header. The inferred type is the narrowest that fits
    every value. Lines with malformed quoting are skipped, as are files whose header is malformed
    or blank.
    """
    file_batches = _FileBatches(spark, location, pattern, ())
    file_batches.log_refused()
    inferred_type = F.get(F.lit(list(TYPE_WIDENING_ORDER)), "type_rank")
    return file_batches.profile(file_batches.lots).select(
        "file_name",
        "position",
        "column_name",
        F.coalesce(inferred_type, F.lit("string")).alias("inferred_type"),
        "filled_cells",
    )


class _FileBatches:
    """Batches of matching files, with the layout of ``columns`` in each file's header."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        pattern: str,
        columns: Sequence[str],
        standard_only: bool = False,
    ) -> None:
        self._spark = spark
        self._inbox = Inbox(spark, location)
        self.lots: list[dict[str, HeaderSummary]] = []
        self.refused: dict[str, str] = {}
        for batch in self._inbox.lots(pattern):
            headers, errors = self._inbox.headers(batch, columns)
            if standard_only:
                errors |= {
                    name: NON_STANDARD_HEADER_REASON
                    for name in headers
                    if not headers[name].exact
                }
            self.lots.append(
                {name: headers[name] for name in batch if name not in errors}
            )
            self.refused |= errors

    def log_refused(self) -> None:
        for name, reason in self.refused.items():
            logger.warning("refused %s: %s", name, reason)

    def read(self, schema: Mapping[str, str], null_text: str = "") -> FlightScan:
        """Read the files with one scan per header layout in each batch, and union the results."""
        scans = []
        for layout, headers in (
            group
            for batch in self.lots
            for group in group_headers_by_layout(batch).items()
        ):
            num_fields = max(layout) + 1
            for name in headers if not num_fields else ():
                logger.warning(
                    "%s has no usable header, so its rows are all null", name
                )
            fields = prevent_filter_pushdown(
                split_fields(F.col("line_text"), num_fields)
            ).alias("fields")
            records_df = self._inbox.marked_lines(headers).filter(is_record())
            fields_df = records_df.select("file_name", fields)
            scans.append(unpack_fields(fields_df, layout, schema, null_text))
        scans = scans or [empty_table(self._spark, {"file_name": "string", **schema})]
        return FlightScan(
            reduce(DataFrame.union, scans), sum(map(len, self.lots)), self.refused
        )

    def profile(
        self, batches: list[dict[str, HeaderSummary]], null_text: str = ""
    ) -> DataFrame:
        """Return the name, non-null count and widest ``type_rank`` of each column in each file."""
        line = F.col("line_text")
        lines_df = reduce(
            DataFrame.union, map(self._inbox.marked_lines, batches or [{}])
        )
        cells_df = (
            lines_df.filter((F.trim(line) != "") & is_well_quoted(line))
            .select("file_name", "is_header", F.posexplode(split_fields(line)))
            .withColumn(
                "cell", F.when(~F.col("is_header"), F.nullif("col", F.lit(null_text)))
            )
        )
        header_name = F.expr("if(is_header, col, NULL) AS heading")
        return (
            cells_df.groupBy("file_name", F.expr("pos + 1 AS position"), header_name)
            .agg(
                F.count("cell").alias("filled"), F.max(type_rank("cell")).alias("rank")
            )
            .groupBy("file_name", "position")
            .agg(
                F.expr("max(heading) AS heading"),
                F.expr("sum(filled) AS filled_cells"),
                F.expr("max(rank) AS type_rank"),
            )
            .filter("heading IS NOT NULL")
            .withColumn("column_name", F.nullif("heading", F.lit("")))
        )

    def column_types(self, null_text: str = "") -> dict[str, str]:
        """Infer each column's type across the files whose header has at least one flight column."""
        usable_batches = [
            {name: h for name, h in batch.items() if max(h.layout) >= 0}
            for batch in self.lots
        ]
        length_error = F.raise_error(
            F.lit(f"a column name has over {_MAX_NAME_LENGTH} characters")
        )
        length_check = F.when(F.length("column_name") > _MAX_NAME_LENGTH, length_error)
        column_rows = (
            self.profile(usable_batches, null_text)
            .filter("column_name IS NOT NULL")
            .groupBy(length_check.otherwise(F.lower("column_name")).alias("name"))
            .agg(
                F.min("position").alias("position"),
                F.expr("coalesce(max(type_rank), -1)"),
            )
            .orderBy("position", "name")
            .take(_MAX_COLUMNS + 1)
        )
        if len(column_rows) > _MAX_COLUMNS:
            raise ValueError(
                f"the files have more than {_MAX_COLUMNS} different columns"
            )
        return {name: TYPE_WIDENING_ORDER[rank] for name, _, rank in column_rows}
