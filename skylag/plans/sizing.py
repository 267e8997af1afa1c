"""Repartitioning that keeps the partition size bounded as the input grows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Grouping and sorting this many flight records takes at most a few hundred megabytes.
ROWS_PER_TASK = 250_000


def repartition_by_row_count(
    frame: DataFrame, columns: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition by ``columns`` across all cores, adding partitions as ``row_count`` grows.

    By default Spark sizes partitions by compressed bytes and never exceeds the session's shuffle
    partition count, so tasks grow with the input until they spill. Rows with equal ``columns``
    still go to the same partition.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(
        max(num_cores, math.ceil(row_count / ROWS_PER_TASK)), *columns
    )
