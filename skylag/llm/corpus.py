"""Corpus table loading and document transformations shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.plans.lineage import Checkpoint, checkpoint

_HASH_RANGE = 1 << 40
_LEAST_BYTES_PER_TASK = 1 << 20


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` from a directory of Parquet tables."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def select_id_and_text(documents_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid column name collisions."""
    return documents_df.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text"), *extra_cols
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the id string's CRC-32 modulo ``num_folds`` is ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def row_key() -> Column:
    """Return an (id, text hash) key that identifies a document even with duplicate or null ids."""
    # Use nullable fields to match stored keys; casting in a join would add an extra shuffle.
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def compacted(frame: DataFrame, **metrics: Column) -> Checkpoint:
    """Checkpoint ``frame`` and coalesce it to at most one partition per megabyte.

    The output of a full-corpus shuffle can be tiny, and would otherwise carry that shuffle's
    partition count into every downstream stage. Large tables keep their existing partitions.
    """
    checkpointed = checkpoint(frame, **metrics)
    return checkpointed.subset(
        checkpointed.frame.coalesce(
            1 + checkpointed.size_in_bytes // _LEAST_BYTES_PER_TASK
        )
    )


def filter_by_row_keys(documents_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one document row, with all its columns, for each ``row_key`` in ``keys_df``."""
    keyed_df = documents_df.select(
        row_key().alias("row_key"), F.struct("*").alias("document")
    )
    deduped_df = keyed_df.dropDuplicates(["row_key"])
    return deduped_df.join(keys_df.select("row_key"), "row_key", "left_semi").select(
        "document.*"
    )


def join_texts(wanted: Checkpoint, texts_df: DataFrame) -> DataFrame:
    """Join the distinct ``row_key`` values in ``wanted`` to ``texts_df``, one row per key.

    If the keys are too large to broadcast, the texts are deduplicated map-side before the join so
    that a heavily duplicated row does not skew a single task.
    """
    if wanted.is_small:
        return texts_df.join(wanted.join_side, "row_key").dropDuplicates(["row_key"])
    return texts_df.dropDuplicates(["row_key"]).join(wanted.frame, "row_key")


def sample_ids(labels_df: DataFrame, max_per_label: int, max_labels: int) -> DataFrame:
    """Deterministically sample up to ``max_per_label`` ids per ``label``, with a broadcast hint.

    Returns ``doc_id``, ``label``, ``position`` (1-based, in pseudorandom order) and ``population``,
    the approximate number of distinct ids with that label. Ids are prefiltered by hash on the map
    side, so little more than the sample is shuffled. Rows with a null id or label are dropped.
    """
    labels_df = labels_df.select("doc_id", "label").dropna()
    counts_df = labels_df.groupBy("label").agg(
        F.approx_count_distinct("doc_id").alias("population")
    )
    label_counts = checkpoint(counts_df)
    if label_counts.row_count > max_labels:
        raise ValueError(f"there are more than {max_labels} different labels")
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_RANGE)) / _HASH_RANGE
    position = F.row_number().over(
        Window.partitionBy("label").orderBy(hash_fraction, "doc_id")
    )
    return F.broadcast(
        labels_df.join(F.broadcast(label_counts.frame), "label")
        .filter(hash_fraction * F.col("population") < 2 * max_per_label)
        .distinct()
        .withColumn("position", position)
        .filter(F.col("position") <= max_per_label)
    )
