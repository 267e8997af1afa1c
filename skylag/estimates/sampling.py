"""Stratified random sampling with a fixed sample size per group (Meng, 2013)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.columns import all_not_null
from skylag.operators.filters import filter_delayed
from skylag.operators.ranking import top_k
from skylag.operators.skew import join_group_aggregates
from skylag.plans.lineage import checkpoint
from skylag.schema import CORE_COLUMNS
from skylag.sources.sinks import Publisher


def sample_per_group(
    df: DataFrame, key: str, size: int, *, seed: int = 0, margin: float = 8.0
) -> DataFrame:
    """Uniformly sample ``size`` rows per non-null ``key``, keeping all rows of smaller groups.

    Adds ``group_rows``, the group's row count before sampling. Each row gets a random number and
    the rows with the lowest values are selected. Rows are pre-filtered with a threshold derived
    from the group size, padded by ``margin`` standard deviations, so only about ``size`` rows per
    group are shuffled and sorted. If too few rows pass, the threshold is doubled and the selection
    is retried with the same random numbers.
    """
    if size < 1 or margin < 0:
        raise ValueError("size must be positive and margin must not be negative")
    group_counts = checkpoint(
        df.filter(all_not_null(key)).groupBy(key).agg(F.count("*").alias("group_rows")),
        wanted=F.expr(f"coalesce(sum(least(group_rows, {size:d})), 0)"),
    )
    with_rand = df.withColumn("draw", F.rand(seed))
    with_counts = join_group_aggregates(
        with_rand, group_counts, [key], size=F.col("group_rows"), spread_by="draw"
    )
    expected_candidates = size + margin * math.sqrt(size) + margin**2
    while True:
        candidates = with_counts.filter(
            F.col("draw") * F.col("group_rows") < expected_candidates
        )
        selected = top_k(candidates, [F.asc("draw")], size, within=[key])
        sample = checkpoint(selected.select(*df.columns, "group_rows"))
        if sample.row_count >= group_counts.metrics["wanted"]:
            return sample.frame
        expected_candidates *= 2


def estimate_carrier_delay(
    flights: DataFrame, publisher: Publisher, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Publish a sample of each carrier's late arrivals and use it to estimate the average delay."""
    late_arrivals = filter_delayed(flights, "arrdelay").select(*CORE_COLUMNS)
    sample = sample_per_group(late_arrivals, "uniquecarrier", size, seed=seed)
    published = publisher.publish(
        "sample", sample.withColumnRenamed("group_rows", "late_flights")
    )
    return published.groupBy("uniquecarrier", "late_flights").agg(
        F.count("*").alias("sample_size"), F.avg("arrdelay").alias("estimated_delay")
    )
