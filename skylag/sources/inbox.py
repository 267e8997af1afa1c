"""List the text files in a landing directory and read their headers and lines."""

import io
import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from fnmatch import fnmatchcase
from functools import reduce
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from skylag.functions.columns import prevent_filter_pushdown
from skylag.functions.csv_lines import split_fields
from skylag.plans.sessions import clone_session
from skylag.schema import to_ddl
from skylag.sources.filesystem import Folder
from skylag.sources.tables import empty_table

EMPTY_FILE_REASON = "empty file"
FILES_PER_BATCH = 5000

# Under these settings a scan neither splits a file nor packs two files into one task.
_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "4t",
    "spark.sql.files.openCostInBytes": "4t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    "spark.sql.files.ignoreCorruptFiles": "true",
}
# File names that Spark's file source silently skips or fails on.
_UNSCANNABLE_PATH_PATTERN = re.compile(r"(^|/)[_.][^/]*\Z|:|\._COPYING_\Z")
# File extensions that make Spark decompress a file, regardless of its content.
_COMPRESSED_SUFFIX_PATTERN = re.compile(
    r"\.(gz|gzip|bz2|deflate|lz4|snappy|zstd?)\Z", re.IGNORECASE
)
# Magic bytes that identify each compression codec.
_CODEC_MAGIC_BYTES = {b"\x1f\x8b": "gzip", b"BZh": "bz2", b"\x28\xb5\x2f\xfd": "zstd"}
_LINE_COLUMNS = {"file_name": "string", "line_text": "string", "problem": "string"}


class HeaderSummary(NamedTuple):
    """Compact summary of a header line, collected to the driver instead of the full text."""

    layout: tuple[int, ...]
    """Zero-based index of each requested column's first case-insensitive match, or -1 if absent."""
    exact: bool
    """Whether the header consists of only the requested columns, in order and unquoted."""
    size: int
    checksum: int


class Inbox:
    """Recursive reader for the files under ``location``, which may also be a glob or a single file.

    Files are identified by their relative path, such as ``drop0001/2008.csv``. Every file is
    included, so producers should move files in only once they are complete. Files are read with
    Spark's file source. Those it would skip or fail on, such as ``_2008.csv``, ``a:b.csv`` or plain
    text with a ``.gz`` extension, are streamed through Arrow instead, one task per file.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = Folder(spark, location)
        self._root = self._location.enclosing()
        self._scannable: dict[str, bool] = {}

    def lots(
        self, pattern: str = "*", size: int = FILES_PER_BATCH
    ) -> Iterator[list[str]]:
        """Yield the files whose base name matches the glob, in order and in batches of ``size``."""
        root = f"{self._root.path}/"
        names = (path.removeprefix(root) for path in self._location.walk())
        matching_names = (
            name for name in names if fnmatchcase(name.rpartition("/")[2], pattern)
        )
        while batch := list(islice(matching_names, size)):
            yield batch

    def headers(
        self, file_names: Sequence[str], columns: Sequence[str]
    ) -> tuple[dict[str, HeaderSummary], dict[str, str]]:
        """Return header summaries for ``columns``, and an error for each file without a header.

        Only the start of each file is read. If the scan returns no line for a file, it is reopened
        directly, so it is reported as empty or unreadable only once that is confirmed.
        """
        scannable_names = [
            name for name in file_names if not _UNSCANNABLE_PATH_PATTERN.search(name)
        ]
        rows = self._scan_first_lines(scannable_names, columns)
        scanned_names = {row.file_name for row in rows}
        self._scannable |= dict.fromkeys(
            filter(_COMPRESSED_SUFFIX_PATTERN.search, scanned_names), True
        )
        if missing_names := sorted(set(file_names) - scanned_names):
            self._scannable |= dict.fromkeys(missing_names, False)
            rows += _summarize_headers(
                self._stream(missing_names, first_only=True), columns
            ).collect()
        headers = {
            row.file_name: HeaderSummary(
                tuple(row.layout), row.exact, row.size, row.checksum
            )
            for row in reversed(rows)
            if not row.problem
        }
        return headers, {row.file_name: row.problem for row in rows if row.problem}

    def lines(self, file_names: Collection[str]) -> DataFrame:
        """Read the files as ``file_name`` and ``line_text`` rows. Large files are split.

        If a streamed file cannot be fully read, an extra row holds the error in ``problem``.
        """
        names_to_scan, names_to_stream = [], []
        for name in file_names:
            is_plain = not _UNSCANNABLE_PATH_PATTERN.search(
                name
            ) and not _COMPRESSED_SUFFIX_PATTERN.search(name)
            (
                names_to_scan
                if self._scannable.get(name, is_plain)
                else names_to_stream
            ).append(name)
        dfs = [self._scan(self._spark, names_to_scan)] if names_to_scan else []
        dfs += [self._stream(names_to_stream)] if names_to_stream else []
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else empty_table(self._spark, _LINE_COLUMNS)
        )

    def marked_lines(self, headers: Mapping[str, HeaderSummary]) -> DataFrame:
        """Read a batch of files, setting ``is_header`` on each first line and its exact duplicates.

        The job fails if any file cannot be fully read.
        """
        lines = self.lines(headers)
        fingerprints = {header[2:] for header in headers.values()}
        size, checksum = next(iter(fingerprints), (0, 0))
        if len(fingerprints) > 1:
            rows = [
                {"file_name": name, **header._asdict()}
                for name, header in headers.items()
            ]
            fingerprint_table = pa.Table.from_pylist(rows).select(
                ["file_name", "size", "checksum"]
            )
            lines = lines.join(
                F.broadcast(self._spark.createDataFrame(fingerprint_table)), "file_name"
            )
            size, checksum = F.col("size"), F.col("checksum")
        read_error = F.raise_error(F.concat_ws(": ", "file_name", "problem"))
        is_header = (F.octet_length("line_text") == size) & (
            F.xxhash64("line_text") == checksum
        )
        return lines.select(
            "file_name",
            F.when(F.isnull("problem"), F.col("line_text"))
            .otherwise(read_error)
            .alias("line_text"),
            is_header.alias("is_header"),
        )

    def scan_path(self, file_name: str) -> str | None:
        """Return the glob-escaped path of a file with a header, or None if Spark cannot read it."""
        is_scannable = self._scannable.get(file_name, True)
        return _escape_glob(f"{self._root.path}/{file_name}") if is_scannable else None

    def _scan_first_lines(
        self, file_names: Sequence[str], columns: Sequence[str]
    ) -> list[Row]:
        """Collect a header summary for each file by scanning only its first line.

        Spark applies a local limit in each task before the global limit. With one task per file,
        each task stops after one line, which the observation captures before the global limit.
        """
        if not file_names:
            return []
        lines = self._scan(clone_session(self._spark, _ONE_TASK_PER_FILE), file_names)
        # Add a dummy row: the observation reports nothing if no task runs, e.g. all files are empty.
        lines = lines.union(
            lines.sparkSession.range(1).selectExpr(*["NULL"] * 3).coalesce(1)
        )
        observation = Observation()
        lines_metric = F.collect_list(F.struct("*")).alias("lines")
        observed_df = _summarize_headers(lines, columns).observe(
            observation, lines_metric
        )
        observed_df.limit(1).write.format("noop").mode("append").save()
        return [row for row in observation.get["lines"] if row.file_name]

    def _scan(self, spark: SparkSession, file_names: Sequence[str]) -> DataFrame:
        root = self._root.path
        paths = [_escape_glob(f"{root}/{name}") for name in file_names]
        text_df = spark.read.text(paths, recursiveFileLookup=True)
        return text_df.select(self._file_name(), "value", F.expr("string(NULL)")).toDF(
            *_LINE_COLUMNS
        )

    def _stream(self, file_names: Sequence[str], first_only: bool = False) -> DataFrame:
        root_uri = self._root.arrow_uri
        schema = pa.schema(dict.fromkeys(_LINE_COLUMNS, pa.string()))

        def to_record_batch(
            name: str, lines: list, problem: str | None = None
        ) -> pa.RecordBatch:
            return pa.record_batch(
                [[name] * len(lines), lines, [problem] * len(lines)], schema
            )

        def read_file(fs: FileSystem, path: str, name: str) -> Iterator[pa.RecordBatch]:
            with fs.open_input_stream(path, compression=None) as stream:
                prefix = (
                    stream.read(4) if _COMPRESSED_SUFFIX_PATTERN.search(name) else b""
                )
            codec = next(
                (
                    c
                    for magic, c in _CODEC_MAGIC_BYTES.items()
                    if prefix.startswith(magic)
                ),
                None,
            )
            stream = fs.open_input_stream(path, compression=codec)
            with io.TextIOWrapper(stream, "utf-8-sig", errors="replace") as reader:
                if first_only:
                    line = reader.readline()
                    yield to_record_batch(
                        name,
                        [line.removesuffix("\n")],
                        None if line else EMPTY_FILE_REASON,
                    )
                    return
                while lines := reader.readlines(1 << 22):
                    yield to_record_batch(
                        name, [line.removesuffix("\n") for line in lines]
                    )

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(root_uri)
            for name in (
                file_names[index]
                for batch in batches
                for index in batch["id"].to_pylist()
            ):
                try:
                    yield from read_file(fs, f"{root}/{name}", name)
                except OSError as error:
                    yield to_record_batch(name, [None], f"unreadable: {error}")

        file_indices = self._spark.range(len(file_names), numPartitions=len(file_names))
        return file_indices.mapInArrow(read_partition, to_ddl(_LINE_COLUMNS))

    def _file_name(self) -> Column:
        encoded = F.replace(F.col("_metadata.file_path"), F.lit(f"{self._root.uri}/"))
        decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
        return F.when(encoded.contains("%"), decoded).otherwise(encoded)


def group_headers_by_layout(
    headers: Mapping[str, HeaderSummary],
) -> dict[tuple[int, ...], dict[str, HeaderSummary]]:
    """Group headers by column positions, so each group can share a scan even if its text varies."""
    groups = defaultdict(dict)
    for name, header in headers.items():
        groups[header.layout][name] = header
    return dict(groups)


def is_record() -> Column:
    """Return a predicate for ``marked_lines`` rows that are neither blank nor a header."""
    return (F.trim("line_text") != "") & ~F.col("is_header")


def _summarize_headers(first_lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    line = F.col("line_text")
    expected_columns = F.lit(list(columns)).cast("array<string>")
    return first_lines.withColumn(
        "names", prevent_filter_pushdown(split_fields(F.lower(line)))
    ).select(
        "file_name",
        "problem",
        F.transform(
            expected_columns, lambda name: F.array_position("names", name) - 1
        ).alias("layout"),
        (F.lower(line) == ",".join(columns)).alias("exact"),
        F.octet_length(line).alias("size"),
        F.xxhash64(line).alias("checksum"),
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
