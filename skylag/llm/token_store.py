"""Store a tokenized corpus as compressed wavelet-matrix shards, searchable without decoding."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.llm.arrays import build_binary_array, lengths_to_offsets
from skylag.llm.corpus import select_id_and_text
from skylag.llm.tasks import SLICE_BYTES, Columns, map_batches, iter_text_slices
from skylag.llm.tokenization import DocumentEncoder
from skylag.llm.wavelet import Shard, WaveletMatrix
from skylag.plans.lineage import materialize
from skylag.sources.filesystem import Folder

_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_documents long"


@dataclass(frozen=True)
class TokenStore:
    """A directory with one file per shard under ``shards/`` and a Parquet ``manifest`` listing them.

    The manifest records each file's ``start``, the total token count of all preceding files. It is
    written last and is the source of truth for which files are committed, so task retries cannot
    add or corrupt shards. Tasks open the files through Arrow, so the directory must be on a file
    system that Arrow supports, such as HDFS, S3, GCS or a shared mount.
    """

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        tokenizer_path: str,
        *,
        end_id: int,
        shard_tokens: int = 1 << 21,
    ) -> TokenStore:
        """Tokenize each document, append ``end_id`` and write the results in ascending id order.

        A null or empty text is stored as just ``end_id``. Null ids sort last, ties are broken by a
        hash of the text, and duplicate rows are kept. Documents never span shards: a shard is
        flushed once it holds at least ``shard_tokens``. An existing store is never overwritten.
        """
        spark = documents.sparkSession
        directory = Folder(spark, path)
        if directory.contains("manifest"):
            raise FileExistsError(directory.path)
        encoder = spark.sparkContext.broadcast(DocumentEncoder(tokenizer_path, end_id))
        shards_uri = f"{directory.arrow_uri}/shards"

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            fs, root = FileSystem.from_uri(shards_uri)
            fs.create_dir(root)
            partition_id = TaskContext.get().partitionId()
            attempt_id = uuid.uuid4().hex[:12]
            for shard_index, shard in enumerate(
                _build_shards(batches, encoder.value, shard_tokens)
            ):
                name = f"{partition_id:07}-{shard_index:06}-{attempt_id}.wm"
                with fs.open_output_stream(f"{root}/{name}") as stream:
                    stream.write(shard.to_bytes())
                sizes = {
                    "n_tokens": shard.offsets[-1:],
                    "n_documents": [len(shard.doc_ids)],
                }
                yield {"part": [partition_id], "file": [name]} | sizes

        schema = "part int, file string, n_tokens long, n_documents long"
        shards_df = materialize(
            map_batches(_range_partition_by_id(documents), write_shards, schema),
            "shards",
        )
        _add_start_offsets(shards_df).write.parquet(f"{directory.path}/manifest")
        return cls(spark, directory.path)

    def manifest(self) -> DataFrame:
        """Return one row per shard with ``file``, ``start``, ``n_tokens`` and ``n_documents``."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` (binary, little-endian 32-bit)."""

        def decode(shard: Shard, shard_start: int) -> Iterator[Columns]:
            yield {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "token_ids": build_binary_array(shard.tokens.ids(), shard.offsets),
            }

        schema = "doc_id long, start long, n_tokens long, token_ids binary"
        return self._for_shards(self.manifest(), decode, schema)

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return ``position`` and ``token_id`` for ``[start, end)``, reading only overlapping shards."""

        def read_range(shard: Shard, shard_start: int) -> Iterator[Columns]:
            positions = np.arange(
                max(start - shard_start, 0), min(end - shard_start, shard.offsets[-1])
            )
            yield {
                "position": shard_start + positions,
                "token_id": shard.tokens.access(positions),
            }

        start_col = F.col("start")
        overlapping_df = self.manifest().filter(
            (start_col < end) & (start_col + F.col("n_tokens") > start)
        )
        return self._for_shards(
            overlapping_df, read_range, "position long, token_id long"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id`` with two rank queries per bit plane and shard."""
        unique_ids = sorted(set(token_ids))

        def count(shard: Shard, _shard_start: int) -> Iterator[Columns]:
            yield {
                "token_id": unique_ids,
                "occurrences": list(map(shard.tokens.count, unique_ids)),
            }

        shard_counts_df = self._for_shards(
            self.manifest(), count, "token_id long, occurrences long"
        )
        return shard_counts_df.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each corpus ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def locate(shard: Shard, shard_start: int) -> Iterator[Columns]:
            positions = shard.tokens.positions(token_id)
            doc_indices = np.searchsorted(shard.offsets, positions, side="right") - 1
            yield {
                "position": shard_start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.offsets[doc_indices],
            }

        return self._for_shards(
            self.manifest(), locate, "position long, doc_id long, offset long"
        )

    def _for_shards(
        self,
        manifest_df: DataFrame,
        func: Callable[[Shard, int], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        shards_uri = f"{Folder(self.spark, self.path).arrow_uri}/shards"

        def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            fs, root = FileSystem.from_uri(shards_uri)
            for batch in batches:
                for entry in batch.to_pylist():
                    with fs.open_input_stream(f"{root}/{entry['file']}") as stream:
                        shard = Shard.from_bytes(stream.read())
                    yield from func(shard, entry["start"])

        # Repartition explicitly: the manifest is tiny, so Spark would create too few tasks for the shards.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return map_batches(
            manifest_df.repartition(num_partitions, "start"), process_shards, schema
        )


def _range_partition_by_id(documents: DataFrame) -> DataFrame:
    """Range-partition and sort by id. The input partition id salts duplicate rows to avoid skew."""
    keyed_df = select_id_and_text(
        documents,
        F.xxhash64("text").alias("text_hash"),
        F.spark_partition_id().alias("lane"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "lane"]
    return (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )


def _build_shards(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, shard_tokens: int
) -> Iterator[Shard]:
    def build_shard(chunks: list[tuple]) -> Shard:
        doc_ids, lengths, ids = zip(*chunks)
        tokens = WaveletMatrix.of(np.concatenate(ids))
        return Shard(
            pa.concat_arrays(doc_ids),
            lengths_to_offsets(np.concatenate(lengths)),
            tokens,
        )

    buffer, buffered_tokens = [], 0
    for chunk in iter_text_slices(batches, min(SLICE_BYTES, 2 * shard_tokens)):
        ids, offsets = encoder.encode(chunk["text"])
        buffer.append((chunk["doc_id"], np.diff(offsets), ids))
        buffered_tokens += len(ids)
        if buffered_tokens >= shard_tokens:
            yield build_shard(buffer)
            buffer, buffered_tokens = [], 0
    if buffer:
        yield build_shard(buffer)


def _add_start_offsets(shards_df: DataFrame) -> DataFrame:
    """Add ``start`` with a two-level prefix sum, so the global window has one row per write task."""
    partition_offsets_df = (
        shards_df.groupBy("part")
        .agg(F.sum("n_tokens").alias("tokens"))
        .selectExpr("part", "sum(tokens) OVER (ORDER BY part) - tokens AS part_start")
    )
    running_total = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("file"))
    start = F.col("part_start") + running_total - F.col("n_tokens")
    manifest_df = shards_df.join(partition_offsets_df, "part").withColumn(
        "start", start
    )
    return manifest_df.select("file", "start", "n_tokens", "n_documents")
