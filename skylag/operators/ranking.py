"""Top-k selection, row numbering and global ranking, with deterministic handling of ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Splitting a 32-bit integer at this bit gives at most 65,536 bands of at most 65,536 values.
_BAND_BITS = 16


def add_row_number(
    df: DataFrame, order: Sequence[Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` in ``order``, partitioned by the ``within`` columns.

    The new column follows the ``within`` columns. Intended for aggregates whose size is bounded by
    the lookup tables. Use ``descending_ranks`` for flight-level data.
    """
    position = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    other_columns = [name for name in df.columns if name not in within]
    return df.select(*within, position.alias("position"), *other_columns)


def top_k(
    df: DataFrame, order: Sequence[Column], k: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows by ``order`` with a ``position``, overall or per ``within`` group.

    Each task keeps only its local top rows before the shuffle.
    """
    if within:
        return add_row_number(df, order, within).filter(F.col("position") <= k)
    return add_row_number(df.orderBy(*order).limit(k), order)


def descending_ranks(
    histogram_df: DataFrame, value_col: str, count_col: str, alias: str
) -> DataFrame:
    """Rank each distinct 32-bit value as one plus the number of rows with a greater value.

    ``histogram_df`` has one row per ``value_col``, with its row count in ``count_col``. Joining the
    result back ranks any number of rows without moving them to a single partition. The cumulative
    sum is computed within bands (value ranges) and then across bands, which bounds both windows.
    """
    banded_df = histogram_df.withColumn("band", F.shiftright(value_col, _BAND_BITS))
    band_counts_df = banded_df.groupBy("band").agg(F.sum(count_col).alias(count_col))
    band_offset = F.sum(count_col).over(Window.orderBy(F.desc("band"))) - F.col(
        count_col
    )
    band_window = Window.partitionBy("band").orderBy(F.desc(value_col))
    return (
        banded_df.withColumn(
            "above_value", F.sum(count_col).over(band_window) - F.col(count_col)
        )
        .join(band_counts_df.select("band", band_offset.alias("above_band")), "band")
        .select(
            value_col, (F.col("above_band") + F.col("above_value") + 1).alias(alias)
        )
    )


def sort_with_salt(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort globally, salting the sort key to spread rows with equal keys across tasks.

    Range partitioning sends all rows with equal keys to one partition, which causes skew. Breaking
    ties by input partition ID splits even exact duplicates and stays deterministic when a task is
    retried.
    """
    salted_df = df.withColumn("input_partition", F.spark_partition_id())
    return salted_df.orderBy(*order, "input_partition").drop("input_partition")
