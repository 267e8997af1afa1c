"""Exactly-once CSV ingestion: no interruption, restart or rerun loses or duplicates a row."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.csv_lines import is_well_quoted, split_fields
from skylag.operators.casts import unpack_fields
from skylag.schema import TYPED_FLIGHTS
from skylag.sources.flight_files import NON_STANDARD_HEADER_REASON, STANDARD_COLUMNS
from skylag.sources.inbox import FILES_PER_BATCH, Inbox, is_record
from skylag.warehouse.versioned_table import VersionedTable

_LINE_COLUMNS = {
    "load": "int",
    "destination": "string",
    "file_name": "string",
    "status": "string",
    "reason": "string",
    "line_text": "string",
    **TYPED_FLIGHTS,
}

_LEDGER_COLUMNS = {
    "file_name": "string",
    "status": "string",
    "reason": "string",
    "total_lines": "bigint",
    "skipped_lines": "bigint",
    "bad_lines": "bigint",
    "load": "int",
}


class FlightIngest:
    """Ingests CSV files into typed flights, quarantined lines and a ledger of processed files.

    A file is ``ignored`` unless its name ends in ``.csv``, ``refused`` unless it is readable and
    has the standard header, and otherwise ``loaded``. Every file gets a ledger entry, with the
    ``reason`` if it was not loaded. Each file name is processed once, so files must be immutable.

    A single pass over a batch of files routes every line to a ``destination``: ``flights``,
    ``quarantine``, or ``dropped``, which keeps the file name but not the text. The lines are
    committed atomically with per-file ``notes``. The ledger is then aggregated from them, and
    catches up after a restart if that step was interrupted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.lines = VersionedTable(
            spark, f"{path}/lines", _LINE_COLUMNS, ["load", "destination"]
        )
        self.ledger = VersionedTable(spark, f"{path}/ledger", _LEDGER_COLUMNS)

    def load(
        self,
        location: str,
        max_files: int | None = None,
        files_per_load: int = FILES_PER_BATCH,
    ) -> int:
        """Load unprocessed files in name order, up to ``max_files``, and return the file count.

        Files are listed, loaded and committed in batches of ``files_per_load``.
        """
        self._update_ledger()
        inbox = Inbox(self._spark, location)
        file_count = 0
        for batch in inbox.lots(size=files_per_load):
            if file_count == max_files:
                break
            if new_files := self._unhandled(batch)[
                : None if max_files is None else max_files - file_count
            ]:
                load_id = self.lines.last_batch + 1
                routed_df = self._routed(inbox, new_files).withColumn(
                    "load", F.lit(load_id)
                )
                self.lines.commit(routed_df, batch_id=load_id)
                self._update_ledger()
                file_count += len(new_files)
        return file_count

    def flights(self) -> DataFrame:
        """Return the typed flights loaded so far, with their ``file_name``."""
        return self._sent_to("flights").select("file_name", *TYPED_FLIGHTS)

    def quarantine(self) -> DataFrame:
        """Return lines with invalid quoting or without 29 fields, with file name and ``reason``."""
        return self._sent_to("quarantine").select("file_name", "reason", "line_text")

    def summary(self) -> DataFrame:
        """Return the ledger joined with control totals of the stored flights, one row per file."""
        totals_df = (
            self.flights()
            .groupBy("file_name")
            .agg(
                F.count("*").alias("loaded_rows"),
                F.sum("arrdelay").alias("arrdelay_sum"),
            )
        )
        metrics = [
            "total_lines",
            "skipped_lines",
            "loaded_rows",
            "bad_lines",
            "arrdelay_sum",
        ]
        files_df = self.ledger.read().join(totals_df, "file_name", "left").fillna(0)
        return files_df.select("file_name", "status", *metrics)

    def _unhandled(self, file_names: Sequence[str]) -> list[str]:
        names_df = self._spark.createDataFrame(pa.table({"file_name": file_names}))
        entries_df = self.ledger.read().join(
            F.broadcast(names_df), "file_name", "left_semi"
        )
        processed = {
            entry.file_name for entry in entries_df.select("file_name").collect()
        }
        return [name for name in file_names if name not in processed]

    def _routed(self, inbox: Inbox, file_names: Sequence[str]) -> DataFrame:
        """Classify files and route their lines. Files ignored by name skip header validation."""
        ignored = {
            name: "not named .csv" for name in file_names if not name.endswith(".csv")
        }
        headers, refused = inbox.headers(
            [n for n in file_names if n not in ignored], STANDARD_COLUMNS
        )
        non_standard = {
            name: NON_STANDARD_HEADER_REASON
            for name, header in headers.items()
            if not header.exact
        }
        loaded = {name: header for name, header in headers.items() if header.exact}
        refused |= non_standard
        reasons = {
            "ignored": ignored,
            "refused": refused,
            "loaded": dict.fromkeys(loaded),
        }
        notes = [
            (name, status, reason)
            for status in reasons
            for name, reason in reasons[status].items()
        ]
        notes_schema = pa.schema(
            dict.fromkeys(["file_name", "status", "reason"], pa.string())
        )
        routed_df = _route_lines(inbox.marked_lines(loaded)).unionByName(
            self._spark.createDataFrame(
                pa.table(list(zip(*notes)), notes_schema)
            ).selectExpr("*", "'notes' AS destination"),
            allowMissingColumns=True,
        )
        for status, names in (("ignored", ignored), ("refused", non_standard)):
            rejected_df = inbox.lines(names).selectExpr(
                "file_name",
                f"'{status}' AS status",
                "problem AS reason",
                "if(problem IS NULL, 'dropped', 'notes') AS destination",
            )
            routed_df = routed_df.unionByName(rejected_df, allowMissingColumns=True)
        return routed_df

    def _sent_to(self, destination: str) -> DataFrame:
        return self.lines.read(
            {part for part in self.lines.partitions if part[1] == destination}
        )

    def _update_ledger(self) -> None:
        last_recorded = self.ledger.last_batch
        last_loaded = self.lines.last_batch
        if last_recorded == last_loaded:
            return
        lines_df = self.lines.read(
            {part for part in self.lines.partitions if part[0] > last_recorded}
        )
        notes_by_file = lines_df.filter("destination = 'notes'").groupBy("file_name")
        reasons = F.expr(
            "nullif(array_join(array_sort(collect_list(reason)), '; '), '') AS reason"
        )
        entries_df = (
            lines_df.groupBy("load", "file_name", "status")
            .agg(
                F.expr("count_if(destination != 'notes') AS total_lines"),
                F.expr(
                    "count_if(status = 'loaded' AND destination = 'dropped') AS skipped_lines"
                ),
                F.expr("count_if(destination = 'quarantine') AS bad_lines"),
            )
            .join(notes_by_file.agg(reasons), "file_name")
        )
        self.ledger.append(entries_df, batch_id=last_loaded)


def _route_lines(lines_df: DataFrame) -> DataFrame:
    num_fields = len(STANDARD_COLUMNS)
    record = F.col("record")
    reason = (
        F.when(~is_well_quoted(record), "broken quoting")
        .when(F.array_size("fields") < num_fields, "too few fields")
        .when(F.array_size("fields") > num_fields, "too many fields")
    )
    records_df = lines_df.withColumn("record", F.when(is_record(), F.col("line_text")))
    validated_df = records_df.withColumn(
        "fields", split_fields(record, num_fields)
    ).withColumn("reason", reason)
    routed_df = validated_df.selectExpr(
        "file_name",
        "'loaded' AS status",
        "reason",
        """CASE WHEN record IS NULL THEN 'dropped'
                WHEN reason IS NULL THEN 'flights'
                ELSE 'quarantine' END AS destination""",
        "if(reason IS NULL, NULL, record) AS line_text",
        "if(reason IS NULL, fields, NULL) AS fields",
    )
    return unpack_fields(routed_df, range(num_fields), TYPED_FLIGHTS)
