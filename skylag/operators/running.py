"""Running sums, minima and maxima over groups that are too large for one window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each aggregate function, paired with a null-safe function that merges two partial results.
_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda left, right: F.nvl(left, F.lit(0)) + F.nvl(right, F.lit(0))),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def add_running_aggregate(
    df: DataFrame,
    agg_name: str,
    value: Column,
    *,
    group: Sequence[str],
    band: Column,
    order: Sequence[Column | str],
    alias: str,
) -> DataFrame:
    """Add the ``sum``, ``min`` or ``max`` of ``value`` over the preceding rows in each group.

    Rows are ordered by ``band``, such as a day, and then by ``order``. Each band is a separate
    window partition whose result is merged with the aggregate of the preceding bands, so no task
    processes a whole group. ``group`` and ``band`` must not be null. ``df`` is scanned twice.
    """
    agg_func, merge_func = _RUNNING_AGGREGATES[agg_name]
    frame_bounds = (Window.unboundedPreceding, -1)
    prior_bands_window = (
        Window.partitionBy(*group).orderBy("_band").rowsBetween(*frame_bounds)
    )
    prior_rows_window = (
        Window.partitionBy(*group, "_band").orderBy(*order).rowsBetween(*frame_bounds)
    )
    banded_df = df.withColumn("_band", band)
    prior_bands_df = (
        banded_df.groupBy(*group, "_band")
        .agg(agg_func(value).alias("_carried"))
        .withColumn("_carried", agg_func("_carried").over(prior_bands_window))
    )
    running_value = merge_func(
        F.col("_carried"), agg_func(value).over(prior_rows_window)
    )
    return banded_df.join(prior_bands_df, [*group, "_band"]).select(
        *df.columns, running_value.alias(alias)
    )
