"""Skew detection and salted joins for keys with too many rows for one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.plans import sizing
from skylag.plans.lineage import Checkpoint, checkpoint

# Expected sampled rows for a group at the limit. The chance of fewer than half is about 1 in 10^8.
_EXPECTED_SAMPLE_HITS = 100
# Splits are smaller than an average partition, so a few landing in one task do not cause skew.
_PARTS_PER_TASK = 8


def find_skewed_keys(df: DataFrame, keys: Sequence[str], limit: int) -> Checkpoint:
    """Return the ``keys`` of groups with at least ``limit`` rows, and of some close to the limit.

    Group sizes are estimated from a small sample, so very little data is shuffled. The result is
    approximate: use it only to choose between equivalent execution strategies.
    """
    fraction = min(1.0, _EXPECTED_SAMPLE_HITS / limit)
    sample_counts_df = df.sample(fraction=fraction, seed=0).groupBy(*keys).count()
    return checkpoint(
        sample_counts_df.filter(F.col("count") >= fraction * limit / 2).drop("count")
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    *,
    unique_facts: int | None = None,
) -> DataFrame:
    """Run an inner or left join, salting ``left_df`` to spread skewed keys across tasks.

    The salt is a hash of the ``spread_by`` column. Rows of ``right_df`` are replicated only for the
    salt values that occur for their key. Finding those shuffles the distinct left keys twice.

    If ``right_df`` is unique on the join keys, pass its row count as ``unique_facts`` to avoid
    those shuffles. The key columns must then have the same types on both sides.
    """
    if unique_facts is None:
        salted_df = left_df.withColumn(
            "_salt",
            F.pmod(F.xxhash64(spread_by), F.lit(_get_shuffle_partitions(left_df))),
        )
        replicated_df = (
            salted_df.select(*keys, "_salt").distinct().join(right_df, list(keys))
        )
    else:
        salted_df, replicated_df = _salt_skewed_keys(
            left_df, right_df, keys, spread_by, unique_facts
        )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def skew_safe_left_join(
    left_df: DataFrame,
    right: Checkpoint,
    keys: Sequence[str],
    spread_by: str,
    *,
    unique: bool = False,
) -> DataFrame:
    """Left join without skew, using a broadcast join if ``right`` is small, else a salted join.

    Set ``unique`` only if ``right`` has at most one row per key and the key types of both sides
    match.
    """
    if right.is_small:
        return left_df.join(right.join_side, list(keys), "left")
    unique_facts = right.row_count if unique else None
    return salted_join(
        left_df, right.frame, keys, spread_by, "left", unique_facts=unique_facts
    )


def join_group_aggregates(
    df: DataFrame,
    aggregates: Checkpoint,
    keys: Sequence[str],
    *,
    size: Column,
    spread_by: str,
) -> DataFrame:
    """Inner join ``df`` to ``aggregates``, which has one row per group with the group's ``size``.

    If ``aggregates`` is too large to broadcast, skewed groups are salted by the ``spread_by``
    column in proportion to their size. Only a few groups per task can be that large, so their keys
    can always be broadcast. Unlike in ``salted_join``, ``df`` is shuffled only once.
    """
    if aggregates.is_small:
        return df.join(aggregates.join_side, list(keys))
    total_size = aggregates.frame.agg(F.sum(size)).first()[0] or 0
    split_size = max(1, total_size / (_PARTS_PER_TASK * _get_shuffle_partitions(df)))
    splits_df = aggregates.frame.withColumn(
        "_parts", F.greatest(F.ceil(size / split_size), F.lit(1))
    )
    skewed_keys_df = F.broadcast(splits_df.filter("_parts > 1").select(*keys, "_parts"))
    salt = F.pmod(F.xxhash64(spread_by), F.coalesce("_parts", F.lit(1)))
    salted_df = (
        df.join(skewed_keys_df, list(keys), "left")
        .withColumn("_salt", salt)
        .drop("_parts")
    )
    replicated_df = splits_df.withColumn(
        "_salt", F.expr("explode(sequence(0, _parts - 1))")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt", "_parts")


def _salt_skewed_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    right_count: int,
) -> tuple[DataFrame, DataFrame]:
    """Prepare a shuffle hash join on ``keys`` and ``_salt``, with ``right_df`` as the build side.

    Left rows are counted in a few hash buckets per task, so the counts can always be broadcast. A
    bucket with N times the mean count gets N salt values, and its right rows are replicated for
    each. At worst this roughly doubles the right side. The partition count scales with
    ``right_count``.
    """
    num_partitions = max(
        _get_shuffle_partitions(left_df), math.ceil(right_count / sizing.ROWS_PER_TASK)
    )
    num_buckets = _PARTS_PER_TASK * num_partitions
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
    bucket_counts = checkpoint(
        left_df.groupBy(bucket.alias("_bucket")).count(), total=F.sum("count")
    )
    split_size = max(1, (bucket_counts.metrics["total"] or 0) / num_buckets)
    splits_df = bucket_counts.frame.select(
        "_bucket", F.floor(F.col("count") / split_size).alias("_parts")
    )
    skewed_buckets_df = F.broadcast(splits_df.filter("_parts > 1"))
    num_splits = F.coalesce("_parts", F.lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted_df = df.join(
            skewed_buckets_df, bucket == F.col("_bucket"), "left"
        ).withColumn("_salt", salt)
        return salted_df.drop("_bucket", "_parts").repartition(
            num_partitions, *keys, "_salt"
        )

    replicated_df = salt_and_repartition(
        right_df, F.explode(F.sequence(F.lit(0), num_splits - 1))
    )
    return salt_and_repartition(
        left_df, F.pmod(F.xxhash64(spread_by), num_splits)
    ), replicated_df.hint("shuffle_hash")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
