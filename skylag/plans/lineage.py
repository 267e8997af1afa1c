"""Lineage truncation on shared storage, and a driver loop for iterative algorithms."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from skylag.functions.columns import quoted
from skylag.plans.workspace import new_scratch_path, get_checkpoint_dir

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


@dataclass(frozen=True)
class Checkpoint:
    """A DataFrame checkpointed to shared storage, with the metrics observed while writing it."""

    frame: DataFrame
    row_count: int
    size_in_bytes: int
    metrics: Mapping[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the estimated size is within the session's broadcast threshold."""
        return self.size_in_bytes <= _broadcast_threshold(self.frame.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame to use in a join, with a broadcast hint if it is small enough."""
        return F.broadcast(self.frame) if self.is_small else self.frame

    def subset(self, frame: DataFrame) -> Checkpoint:
        """Wrap a subset of the rows or columns, reusing these statistics as an upper bound."""
        return replace(self, frame=frame)


def checkpoint(frame: DataFrame, **metrics: Column) -> Checkpoint:
    """Eagerly checkpoint ``frame``, collecting the aggregate ``metrics`` in the same pass."""
    get_checkpoint_dir(frame.sparkSession)
    observation = Observation()
    metric_exprs = {
        "row_count": F.expr("count(*)"),
        "size_in_bytes": _estimate_total_bytes(frame),
        **metrics,
    }
    checkpointed_df = frame.observe(
        observation, *_alias_columns(metric_exprs)
    ).checkpoint()
    observed = observation.get
    return Checkpoint(
        checkpointed_df,
        observed.pop("row_count"),
        observed.pop("size_in_bytes"),
        observed,
    )


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to Parquet in the checkpoint directory and read it back.

    Prefer this to a checkpoint for data that scales with the flights table: later reads get column
    pruning and predicate pushdown, and Spark plans them using the actual size.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    *,
    until: Column | None = None,
    max_steps: int | None = None,
    steps_per_checkpoint: int = 4,
    partition_by: Sequence[str] = (),
    **metrics: Column,
) -> Checkpoint:
    """Apply ``step`` to ``state`` until the aggregate ``until`` is true, or ``max_steps`` times.

    ``until`` is evaluated only at checkpoints, so it must be safe to run extra steps after the
    condition is met. If no step combines rows with different ``partition_by`` values, passing those
    columns lets all steps between two checkpoints share one shuffle.
    """
    if until is None and max_steps is None:
        raise ValueError("a loop needs a stop condition or a number of steps")
    if max_steps is not None and max_steps < 0:
        raise ValueError("the number of steps must not be negative")
    stop_condition = F.lit(False) if until is None else until
    step_count = 0
    while True:
        state = repartition_across_cores(state, partition_by)
        for _ in range(steps_per_checkpoint):
            if step_count == max_steps:
                break
            state = step(state)
            step_count += 1
        checkpointed = checkpoint(state, finished=stop_condition, **metrics)
        if (
            checkpointed.metrics["finished"]
            or step_count == max_steps
            or not checkpointed.row_count
        ):
            return checkpointed
        state = checkpointed.frame


def repartition_across_cores(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash-partition by ``columns``, if any, across all cores regardless of the input size.

    Use this for small inputs that are about to fan out, where Spark would choose too few
    partitions based on the input size.
    """
    if not columns:
        return frame
    return frame.repartition(
        frame.sparkSession.sparkContext.defaultParallelism, *columns
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _estimate_total_bytes(frame: DataFrame) -> Column:
    """Estimate the size as 8 bytes per value and per row, plus all variable-width value lengths."""
    terms = [str(8 * (len(frame.columns) + 1))]
    terms += [
        f"coalesce(octet_length(CAST({quoted(field.name)} AS string)), 0)"
        for field in frame.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    return F.expr(f"coalesce(sum({' + '.join(terms)}), 0)")


def _broadcast_threshold(spark: SparkSession) -> int:
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", threshold).groups()
    return int(number) * _BYTE_UNITS[unit]
