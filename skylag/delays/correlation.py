"""Pairwise correlation of daily departure delays between airports."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.columns import all_not_null
from skylag.operators.filters import filter_valid_dates
from skylag.operators.lookups import airport_lookup
from skylag.plans.lineage import checkpoint, repartition_across_cores

_SCHEMA = "src string, dst string, lag_days int, paired_days bigint, correlation double"
_TILE_KEYS = ["src_block", "dst_block"]


def compute_delay_correlations(
    flights: DataFrame,
    airports: DataFrame,
    *,
    lags: Sequence[int] = (0, 1),
    min_days: int = 30,
    block_size: int = 64,
) -> DataFrame:
    """Compute lagged Pearson correlations of daily departure delay for all pairs in ``airports``.

    Each time series holds daily mean delays, with early departures counted as 0. A pair needs at
    least ``min_days`` overlapping days, and its correlation is null if either series is constant
    over those days. To avoid a row-level self-join, each task processes the series of two blocks
    of airports as matrices.
    """
    daily_means = (
        filter_valid_dates(flights.where(all_not_null("depdelay")))
        .groupBy("origin", F.unix_date("flight_date").alias("day"))
        .agg(F.expr("sum(greatest(depdelay, 0)) / count(*) AS level"))
    )
    checkpointed = checkpoint(
        airport_lookup(airports, "origin").keep_known(daily_means),
        airports=F.approx_count_distinct("origin"),
    )
    num_blocks = checkpointed.metrics["airports"] // block_size + 1

    def group_by_tile(hash_block_col: str, replica_block_col: str):
        replicated = checkpointed.frame.selectExpr(
            "*",
            f"pmod(hash(origin), {num_blocks}) AS {hash_block_col}",
            f"explode(sequence(0, {num_blocks - 1})) AS {replica_block_col}",
        )
        return repartition_across_cores(replicated, _TILE_KEYS).groupBy(*_TILE_KEYS)

    def normalize_columns(matrix: np.ndarray) -> np.ndarray:
        """Mean-center each column and scale it to unit L2 norm. Constant columns become NaN."""
        has_variance = np.nanmax(matrix, axis=0) > np.nanmin(matrix, axis=0)
        centered = np.nan_to_num(matrix - np.nanmean(matrix, axis=0))
        return centered / np.where(
            has_variance, np.linalg.norm(centered, axis=0), np.nan
        )

    def correlate_tile(src_pdf: pd.DataFrame, dst_pdf: pd.DataFrame) -> pd.DataFrame:
        dst_by_day = dst_pdf.pivot(index="day", columns="origin", values="level")
        results = []
        for src, src_rows in src_pdf.sort_values("day").groupby("origin"):
            for lag in lags if len(src_rows) >= min_days else ():
                dst_values = dst_by_day.reindex(src_rows["day"] + lag).to_numpy(float)
                paired_days = np.isfinite(dst_values).sum(axis=0)
                valid_mask = (paired_days >= min_days) & (dst_by_day.columns != src)
                dst_values = dst_values[:, valid_mask]
                src_values = np.where(
                    np.isfinite(dst_values), src_rows[["level"]].to_numpy(), np.nan
                )
                pearson = (
                    normalize_columns(src_values) * normalize_columns(dst_values)
                ).sum(axis=0)
                columns = {
                    "dst": dst_by_day.columns[valid_mask],
                    "paired_days": paired_days[valid_mask],
                }
                if valid_mask.any():
                    columns |= {"src": src, "lag_days": lag, "correlation": pearson}
                    results.append(pd.DataFrame(columns))
        return pd.concat(results) if results else pd.DataFrame()

    return (
        group_by_tile(*_TILE_KEYS)
        .cogroup(group_by_tile(*reversed(_TILE_KEYS)))
        .applyInPandas(correlate_tile, _SCHEMA)
    )
