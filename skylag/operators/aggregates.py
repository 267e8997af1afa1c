"""Grouped sums, means and medians, with pre-aggregation before any lookup joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.operators.lookups import Lookup


def aggregate_totals(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Mapping[str, Column],
    through: Sequence[Lookup] = (),
) -> DataFrame:
    """Compute sums and counts per ``keys``, as if ``df`` were first joined to ``through``.

    ``keys`` may include columns added by the lookups. Rows are pre-aggregated by their grouping
    and join keys before any join, so only partial sums are shuffled, busy airports cause no skew,
    and duplicate lookup rows scale the totals instead of fanning out the rows.
    """
    lookup_cols = {name for lookup in through for name in lookup.attributes}
    input_keys = [key for key in keys if key not in lookup_cols]
    pre_agg_keys = dict.fromkeys([*input_keys, *(lookup.key for lookup in through)])
    grouped = df.groupBy(*(pre_agg_keys if through else keys))
    result = grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    if not through:
        return result
    for lookup in through:
        result = lookup.scale(result, agg_exprs)
    return result.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in agg_exprs))


def aggregate_mean(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    alias: str,
    *,
    through: Sequence[Lookup] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Compute the mean of non-null ``measure`` values per ``keys``, and optionally their count.

    Integer measures are summed exactly and divided once, so equal means compare equal regardless
    of partitioning.
    """
    totals = aggregate_totals(
        df, keys, {"values": F.count(measure), "total": F.sum(measure)}, through
    )
    count_cols = [F.col("values").alias(count_as)] if count_as else []
    return totals.select(
        *keys, *count_cols, F.try_divide("total", "values").alias(alias)
    )


def lower_median(
    df: DataFrame, keys: Sequence[str], measure: str, alias: str
) -> DataFrame:
    """Compute the exact lower median of an integer-minute ``measure`` per ``keys``.

    Uses a cumulative histogram to avoid collecting or sorting each group's raw rows.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy(measure)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reaches_median = 2 * F.sum("count").over(cumulative_window) >= F.sum("count").over(
        group_window
    )
    histogram = (
        df.groupBy(*keys, measure).count().withColumn("past_half", reaches_median)
    )
    return histogram.filter("past_half").groupBy(*keys).agg(F.min(measure).alias(alias))
