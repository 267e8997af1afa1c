"""Base class for the streaming jobs."""

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skylag.sources.filesystem import Folder

_STREAM_ID_FILE = "stream-id"


class LiveTable(ABC):
    """A table stored at ``path`` and incrementally updated by a streaming query.

    The checkpoint is stored alongside the table, so restarting with the same path resumes from the
    last run. Spark then replays any unfinished batch, so ``apply`` must be idempotent. The table is
    tied to the checkpoint it was created with. A query with any other checkpoint fails, because it
    would double-count or skip rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def start(
        self, stream_df: DataFrame, *, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as ``"1 minute"``.

        By default, process all available data and then stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._apply_if_owner)
            .start()
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, with any state managed by Spark."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored table with one micro-batch of ``transform`` output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def _apply_if_owner(self, batch_df: DataFrame, batch_id: int) -> None:
        table_dir = Folder(self.spark, self.path)
        stream_id = json.loads(table_dir.read("checkpoint/metadata"))["id"]
        if not table_dir.contains(_STREAM_ID_FILE):
            table_dir.create(_STREAM_ID_FILE, stream_id)
        elif table_dir.read(_STREAM_ID_FILE) != stream_id:
            raise RuntimeError(
                f"the stream that wrote {self.path} has lost its checkpoint"
            )
        self.apply(batch_df, batch_id)
