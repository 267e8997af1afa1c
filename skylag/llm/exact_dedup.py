"""Exact deduplication by tree-merging sorted digest runs, using only built-in Spark functions.

Each input partition produces one run: its sorted distinct digests, each with its top-ranked row.
Runs are merged in a binomial tree. Every round clears the next low-order bits of the run ids and
merges the runs that then share an id. A duplicate group of any size is therefore reduced to one
entry per run before it is shuffled. Each merged run is partitioned by digest across all tasks, so
the root of the tree has the same parallelism as the leaves.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.corpus import filter_by_row_keys, row_key, join_texts
from skylag.plans.lineage import checkpoint, materialize

_WHITE_SPACE = " \t\n\v\f\r"
# Guard against digest collisions by also matching on length and an independent checksum.
_DEDUP_KEYS = ["digest", "byte_count", "checksum"]

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of the text's UTF-8 bytes."""
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicates(
    documents_df: DataFrame,
    *,
    digits_per_round: int = 2,
    digest: Digest = sha256,
    compare_texts: bool = True,
) -> DataFrame:
    """Group texts that are identical ignoring ASCII whitespace, and pick one row to keep per group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` (of the text with
    whitespace removed) and ``row_key`` for each row. The row with the most code points is kept,
    with ties broken by smallest id, nulls last. Exactly one row per group is marked ``kept``, even
    if rows are identical. Null, empty and whitespace-only texts form a single group.

    Each round merges ``2 ** digits_per_round`` runs. With ``compare_texts``, group members are also
    compared byte for byte, and a hash collision raises an error before any row is dropped.
    """
    if digits_per_round < 1:
        raise ValueError("a round must merge at least two runs")
    fingerprints_df = materialize(
        _compute_fingerprints(documents_df, digest), "digests"
    )
    leaves_df = _merge_sorted_runs(
        fingerprints_df.withColumn("group_size", F.lit(1)), F.col("run")
    )
    max_run_id = fingerprints_df.agg(F.max("run")).first()[0] or 0
    runs_df = leaves_df
    for cleared_bits in range(0, max_run_id.bit_length(), digits_per_round):
        runs_df = _merge_sorted_runs(
            runs_df, F.col("run").bitwiseAND(-1 << (cleared_bits + digits_per_round))
        )
    groups_df = runs_df.select(
        *_DEDUP_KEYS, F.col("best").alias("keeper"), "group_size"
    )
    # Join back through the leaf runs so that a large duplicate group does not skew a single task.
    run_groups_df = leaves_df.select("run", *_DEDUP_KEYS).join(groups_df, _DEDUP_KEYS)
    result_df = fingerprints_df.join(run_groups_df, ["run", *_DEDUP_KEYS]).select(
        "row_key.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("best.row_no") == F.col("keeper.row_no")).alias("kept"),
        "digest",
        "row_key",
    )
    if compare_texts:
        result_df = materialize(result_df, "exact-duplicates")
        _check_hash_collisions(documents_df, result_df.filter("group_size > 1"), digest)
    return result_df


def drop_exact_duplicates(documents_df: DataFrame, **options) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their original columns."""
    return filter_by_row_keys(
        documents_df, find_exact_duplicates(documents_df, **options).filter("kept")
    )


def _compute_fingerprints(documents_df: DataFrame, digest: Digest) -> DataFrame:
    """Compute each row's run id, row key, dedup keys and ``best`` sort key (the lowest is kept)."""
    sort_key = F.struct(
        (-F.coalesce(F.length("text"), F.lit(0))).alias("brevity"),
        F.isnull("doc_id").alias("nameless"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    return documents_df.select(
        F.spark_partition_id().alias("run"),
        sort_key.alias("best"),
        row_key().alias("row_key"),
        _remove_whitespace().alias("bare"),
    ).select("run", "best", "row_key", *_identity(digest))


def _merge_sorted_runs(runs_df: DataFrame, receiver: Column) -> DataFrame:
    """Merge into one sorted run per ``receiver``; a struct ``min`` uses sort-based aggregation."""
    return runs_df.groupBy(receiver.alias("run"), *_DEDUP_KEYS).agg(
        F.min("best").alias("best"), F.sum("group_size").alias("group_size")
    )


def _check_hash_collisions(
    documents_df: DataFrame, duplicates_df: DataFrame, digest: Digest
) -> None:
    duplicate_keys = checkpoint(duplicates_df.select("row_key").distinct())
    texts_df = documents_df.select(row_key().alias("row_key"), "text")
    distinct_df = (
        join_texts(duplicate_keys, texts_df)
        .select(_remove_whitespace().alias("bare"))
        .distinct()
    )
    if distinct_df.groupBy(*_identity(digest)).count().filter("count > 1").count():
        raise RuntimeError("different texts agree in digest, length and checksum")


def _identity(digest: Digest) -> list[Column]:
    key_cols = [digest(F.col("bare")), F.octet_length("bare"), F.xxhash64("bare")]
    return [col.alias(name) for col, name in zip(key_cols, _DEDUP_KEYS)]


def _remove_whitespace() -> Column:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), _WHITE_SPACE, text)
