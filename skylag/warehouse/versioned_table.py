"""Atomic commits for a partitioned Parquet table.

Overwriting partitions in place can lose data if the application fails mid-write. Instead, each
change is written to a new folder under ``data`` and takes effect when a manifest under ``versions``
lists the folders that now make up the table. The manifest also records the last batch applied, so a
restarted stream can skip it. Only one writer at a time is supported. Files are never deleted.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skylag.operators.joins import null_safe_join
from skylag.plans.lineage import Checkpoint, checkpoint
from skylag.plans.sessions import changed_setting
from skylag.schema import to_ddl
from skylag.sources.filesystem import Folder
from skylag.sources.tables import empty_table

# The values of the partition columns: integers, strings that need no path escaping, or None.
Partition = tuple[int | str | None, ...]

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# During a bulk load, a task keeps one file open per partition it writes, so buffers are kept small.
_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 128
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size": 64 * 2**10,
}
# An open file takes about as much memory as sorting several thousand rows.
_ROWS_PER_FILE = 10_000


class VersionedTable:
    """A table with the given ``columns`` at ``path``. It is empty until its first commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._data_path = f"{path}/data"
        self._versions = Folder(spark, f"{path}/versions")
        self._columns = columns
        self._partition_by = list(partition_by)
        self._latest = {"version": 0, "last_batch": -1, "folders": {}}

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._current()["version"]

    @property
    def last_batch(self) -> int:
        """The last ``batch_id`` that was committed, or -1."""
        return self._current()["last_batch"]

    @property
    def partitions(self) -> set[Partition]:
        """The non-empty partitions."""
        return {tuple(values) for values in self._current()["folders"].values()}

    def has_applied(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is the last committed batch, replayed after a restart."""
        last_batch = self.last_batch
        if batch_id < last_batch:
            raise RuntimeError(
                f"batch {batch_id} comes after batch {last_batch}: the stream has lost its "
                "checkpoint and would count rows twice"
            )
        return batch_id == last_batch

    def live_folders(
        self, partitions: Collection[Partition] | None = None
    ) -> list[str]:
        """Return the current data folders. Any others only serve readers of earlier versions."""
        return [
            f"{self._data_path}/{folder}" for folder in self._folders_of(partitions)
        ]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read a snapshot of all or some partitions. Later commits do not change the result."""
        return self._read(self._folders_of(partitions))

    def stage(self, changes_df: DataFrame) -> Checkpoint:
        """Checkpoint the changes, recording the affected partitions in the ``partitions`` metric."""
        return checkpoint(changes_df, partitions=self._partitions_present())

    def read_touched(self, staged: Checkpoint) -> DataFrame:
        """Read the current rows of the partitions affected by the staged changes."""
        return self.read(staged.metrics["partitions"])

    def commit(
        self,
        df: DataFrame,
        *,
        replacing: Collection[Partition] = (),
        batch_id: int | None = None,
        write_options: Mapping[str, int] | None = None,
    ) -> None:
        """Atomically add ``df`` and drop the existing rows of the partitions in ``replacing``."""
        self._commit(df, self._folders_of(replacing), batch_id, **(write_options or {}))

    def load(self, df: DataFrame) -> None:
        """Bulk load ``df``, with each task writing rows directly to their partitions' files.

        Nothing is sorted. The rows are shuffled only if a task would have too many files open.
        """
        compacted_df = self.compacted(df, file_limit=_MAX_OPEN_FILES)
        with changed_setting(
            df.sparkSession, _MAX_OPEN_FILES_SETTING, str(_MAX_OPEN_FILES)
        ):
            self.commit(compacted_df, write_options=_SMALL_BUFFER_OPTIONS)

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        max_folders: int = 32,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append ``df``, compacting the small folders of any partition that has ``max_folders``.

        Compaction is size-tiered, so a row is rewritten a logarithmic number of times. When
        compaction runs, ``combine`` may merge the compacted and appended rows.
        """
        folders_by_partition = defaultdict(list)
        for folder, values in self._current()["folders"].items():
            folders_by_partition[tuple(values)].append(folder)
        fragmented = [
            folders
            for folders in folders_by_partition.values()
            if len(folders) >= max_folders
        ]
        folders_to_compact = [
            folder for folders in fragmented for folder in self._small_ones(folders)
        ]
        combined_df = self._read(folders_to_compact).unionByName(self._typed(df))
        if folders_to_compact and combine:
            combined_df = combine(combined_df)
        self._commit(self.compacted(combined_df), folders_to_compact, batch_id)

    def upsert(
        self, df: DataFrame, key: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Upsert ``df``, replacing all stored rows that match on ``key`` with null-safe equality.

        Only the affected partitions are rewritten, so a key must determine its partition.
        This suits summaries with one row per key; use ``append`` for larger tables.
        """
        staged = self.stage(self._typed(df))
        if not staged.row_count:
            return
        keys_df = staged.join_side.select(*key)
        unchanged_df = null_safe_join(
            self.read_touched(staged), keys_df, key, "left_anti"
        )
        merged_df = self.compacted(unchanged_df.unionByName(staged.frame))
        self.commit(
            merged_df, replacing=staged.metrics["partitions"], batch_id=batch_id
        )

    def compacted(self, df: DataFrame, file_limit: int | None = None) -> DataFrame:
        """Rebalance ``df`` to write few, evenly sized files, splitting only large partitions.

        Given a per-task ``file_limit``, first scan the partition columns and skip the shuffle if
        the current distribution already produces few enough files.
        """
        if file_limit and self._make_few_files(df, file_limit):
            return df
        return df.hint("rebalance", *self._partition_by)

    def _make_few_files(self, df: DataFrame, file_limit: int) -> bool:
        """Check that each task stays under ``file_limit``, or half of it if its files are small."""
        task_stats_df = (
            df.select(*self._partition_by, F.spark_partition_id().alias("_task"))
            .groupBy("_task", *self._partition_by)
            .count()
            .groupBy("_task")
            .agg(F.count("*").alias("files"), F.avg("count").alias("rows_per_file"))
        )
        has_large_files = F.col("rows_per_file") >= _ROWS_PER_FILE
        task_limit = F.when(has_large_files, file_limit).otherwise(file_limit // 2)
        return not task_stats_df.filter(F.col("files") >= task_limit).count()

    def _current(self) -> dict:
        """Return the latest manifest. Versions have no gaps, so galloping search avoids a listing."""
        version, step = self._latest["version"], 1
        while step:
            if self._versions.contains(_version_file_name(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        if version > self._latest["version"]:
            self._latest = json.loads(self._versions.read(_version_file_name(version)))
        return self._latest

    def _folders_of(self, partitions: Collection[Partition] | None) -> list[str]:
        selected = (
            self.partitions if partitions is None else set(map(tuple, partitions))
        )
        folders = self._current()["folders"]
        return [
            folder for folder, values in folders.items() if tuple(values) in selected
        ]

    def _small_ones(self, folders: Sequence[str]) -> list[str]:
        """Select the two smallest folders, then each next one no larger than the running total."""
        data_dir = Folder(self._spark, self._data_path)
        selected = []
        total_size = 0
        for size, folder in sorted(
            (data_dir.size_of(folder), folder) for folder in folders
        ):
            if len(selected) >= 2 and size > total_size:
                break
            selected.append(folder)
            total_size += size
        return selected

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_table(self._spark, self._columns)
        paths = [f"{self._data_path}/{folder}" for folder in folders]
        reader = self._spark.read.schema(
            to_ddl({**self._columns, "write_id": "string"})
        )
        return (
            reader.option("basePath", self._data_path)
            .parquet(*paths)
            .select(*self._columns)
        )

    def _commit(
        self,
        df: DataFrame,
        removed_folders: Sequence[str],
        batch_id: int | None,
        **options: int,
    ) -> None:
        current = self._current()
        folders = current["folders"] | self._write(df, **options)
        for folder in removed_folders:
            del folders[folder]
        if folders == current["folders"] and batch_id is None:
            return
        version = current["version"] + 1
        last_batch = current["last_batch"] if batch_id is None else batch_id
        manifest = {"version": version, "last_batch": last_batch, "folders": folders}
        self._versions.create(_version_file_name(version), json.dumps(manifest))

    def _typed(self, df: DataFrame) -> DataFrame:
        casts = [
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in self._columns.items()
        ]
        return df.selectExpr(*casts)

    def _write(self, df: DataFrame, **options: int) -> dict[str, list]:
        write_dir = f"write_id={uuid.uuid4().hex}"
        observation = Observation()
        observed_df = self._typed(df).observe(
            observation, self._partitions_present().alias("partitions")
        )
        writer = observed_df.write.options(**options).partitionBy(*self._partition_by)
        writer.parquet(f"{self._data_path}/{write_dir}")
        written_folders = {}
        for values in observation.get["partitions"]:
            path_segments = [
                f"{name}={_NULL_PARTITION_VALUE if value is None else value}"
                for name, value in zip(self._partition_by, values)
            ]
            written_folders["/".join([write_dir, *path_segments])] = list(values)
        return written_folders

    def _partitions_present(self) -> Column:
        return F.collect_set(F.struct(*self._partition_by))


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"
