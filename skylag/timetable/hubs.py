"""Scheduled connections at carrier hubs, and the connections missed because of delays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.functions.calendar import MINUTES_PER_DAY
from skylag.functions.columns import all_not_null
from skylag.operators.skew import find_skewed_keys
from skylag.plans import sizing
from skylag.plans.sizing import repartition_by_row_count
from skylag.timetable.legs import scheduled_legs

_HUB_KEY = ["airport", "uniquecarrier"]
_HUB_DAY_KEY = [*_HUB_KEY, "day"]
_COUNT_COLUMNS = ["connections", "measured", "missed"]


def connection_counts(
    flights: DataFrame, min_wait: int = 45, max_wait: int = 240
) -> DataFrame:
    """Count ``arrivals``, ``connections`` and ``dead_ends`` per airport and carrier.

    A connection is a departure on the same carrier, ``min_wait`` to ``max_wait`` minutes after an
    arrival, that does not return to the arrival's origin.

    To avoid a range join, arrivals and departures are counted per minute, and the departures in a
    time range are the difference of two running totals. The totals are partitioned by day, so even
    the busiest hub is split into window partitions bounded by the number of minutes and airports.
    """

    def count_connecting_departures(*extra_keys: str) -> Column:
        day_window = Window.partitionBy(*_HUB_DAY_KEY, "part", *extra_keys).orderBy(
            "minute"
        )
        through_max_wait = day_window.rangeBetween(Window.unboundedPreceding, max_wait)
        before_min_wait = day_window.rangeBetween(
            Window.unboundedPreceding, min_wait - 1
        )
        departures = F.sum("departures")
        return departures.over(through_max_wait) - F.coalesce(
            departures.over(before_min_wait), F.lit(0)
        )

    return (
        _aggregate_movements(flights, min_wait, max_wait)
        .withColumn("anywhere", count_connecting_departures())
        .withColumn(
            "onward", F.col("anywhere") - count_connecting_departures("other_end")
        )
        .filter("arrivals > 0")
        .groupBy(*_HUB_KEY)
        .agg(
            F.expr("sum(arrivals) AS arrivals"),
            F.expr("sum(arrivals * onward) AS connections"),
            F.expr("sum(if(onward = 0, arrivals, 0)) AS dead_ends"),
        )
    )


def missed_connections(
    flights: DataFrame, min_wait: int = 45, max_wait: int = 240
) -> DataFrame:
    """Count total, ``measured`` and ``missed`` connections per airport and carrier.

    A connection is measured if both delays are known, and missed if the actual layover is shorter
    than ``min_wait``. This is a range condition on both scheduled and actual time, but it still
    needs no join. Each arrival's range of scheduled minutes is decomposed into aligned power-of-two
    blocks. Every departure in such a block is a scheduled connection, so a prefix sum ordered by
    actual time counts the ones that depart too early.
    """
    movements = _aggregate_movements(flights, min_wait, max_wait, "delay").drop("part")
    return (
        _count_connections_per_arrival(movements, min_wait, max_wait)
        .groupBy(*_HUB_KEY)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .filter("connections > 0")
        .withColumn("missed_share", F.try_divide("missed", "measured"))
    )


def _count_connections_per_arrival(
    movements: DataFrame, min_wait: int, max_wait: int
) -> DataFrame:
    """Return the hub key and the three connection counts for each arrival row.

    All rows of a hub-day must be in the same partition. Blocks are processed in NumPy arrays, one
    block size at a time, because exploding them into rows for a window function would multiply the
    row count. The helpers are nested so that executors do not need to import this package.
    """

    def range_sum(
        keys: np.ndarray, weights: np.ndarray, start: np.ndarray, end: np.ndarray
    ):
        """Sum the weights of the keys in each half-open range ``[start, end)``."""
        order = np.argsort(keys)
        keys = keys[order]
        prefix_sums = np.append(0, np.cumsum(weights[order]))
        return (
            prefix_sums[np.searchsorted(keys, end)]
            - prefix_sums[np.searchsorted(keys, start)]
        )

    def encode_group_ids(table: pa.Table, group_by: list[str]) -> np.ndarray:
        group_ids = np.zeros(len(table), np.int64)
        for name in group_by:
            codes = table[name].combine_chunks().dictionary_encode().indices.to_numpy()
            group_ids = np.unique(group_ids * len(table) + codes, return_inverse=True)[
                1
            ]
        return group_ids

    def count_connecting_departures(table: pa.Table, group_by: list[str]) -> np.ndarray:
        """Count total, measured and missed connections for each arrival row within its group."""
        minute = table["minute"].to_numpy()
        departures = table["departures"].to_numpy()
        is_arrival = table["arrivals"].to_numpy() > 0
        is_departure = departures > 0
        has_delay = table["delay"].is_valid().to_numpy()
        measured_departures = (departures * has_delay)[is_departure]

        # Offset the groups along one timeline, far enough apart that no wait spans two groups.
        timeline = encode_group_ids(table, group_by) * 2 * MINUTES_PER_DAY + minute
        block = timeline[is_departure]
        start = timeline[is_arrival] + min_wait
        end = timeline[is_arrival] + max_wait + 1
        connections = range_sum(block, departures[is_departure], start, end)
        measured = range_sum(block, measured_departures, start, end)

        # Rank the actual times so that block and time fit in one sort key, however large the delay.
        actual_minute = minute + table["delay"].fill_null(0).to_numpy()
        unique_times, departure_rank = np.unique(
            actual_minute[is_departure], return_inverse=True
        )
        cutoff_rank = np.searchsorted(
            unique_times, actual_minute[is_arrival] + min_wait
        )
        missed = np.zeros_like(measured)
        while (is_active := start < end).any():
            # Take the blocks at either end of a range whose parent block is not fully inside it.
            side, arrival_idx = np.nonzero(
                [is_active & (start % 2 == 1), is_active & (end % 2 == 1)]
            )
            block_key = np.where(
                side == 0, start[arrival_idx], end[arrival_idx] - 1
            ) * len(unique_times)
            missed_in_block = range_sum(
                block * len(unique_times) + departure_rank,
                measured_departures,
                block_key,
                block_key + cutoff_rank[arrival_idx],
            )
            np.add.at(missed, arrival_idx, missed_in_block)
            block = block // 2
            start = (start + 1) // 2
            end = end // 2
        return np.stack(
            [
                connections,
                measured * has_delay[is_arrival],
                missed * has_delay[is_arrival],
            ]
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (partition := list(batches)):
            return
        table = pa.Table.from_batches(partition)
        total_counts = count_connecting_departures(table, _HUB_DAY_KEY)
        onward_counts = total_counts - count_connecting_departures(
            table, [*_HUB_DAY_KEY, "other_end"]
        )
        arrival_rows = table.filter(table["arrivals"].to_numpy() > 0)
        counts = onward_counts * arrival_rows["arrivals"].to_numpy()
        yield from pa.table(
            [*arrival_rows.select(_HUB_KEY).columns, *counts], _HUB_KEY + _COUNT_COLUMNS
        ).to_batches()

    output_template = movements.select(
        *_HUB_KEY, *(F.col("arrivals").alias(name) for name in _COUNT_COLUMNS)
    )
    return movements.mapInArrow(process_partition, output_template.schema)


def _aggregate_movements(
    flights: DataFrame, min_wait: int, max_wait: int, *extra_keys: str
) -> DataFrame:
    """Count arrivals and departures per hub, ``other_end``, ``day``, ``minute`` and extra keys.

    ``extra_keys`` may include ``delay``. Each partition holds complete hub-days, and the partition
    count scales with the number of flights. Legs are unpivoted into arrivals and departures only
    after the shuffle, so most legs are shuffled once. Adding ``part`` to the grouping key never
    splits a hub-day, and lets Spark reuse the partitioning instead of shuffling again.
    """
    if not 0 <= min_wait <= max_wait <= MINUTES_PER_DAY:
        raise ValueError("waits must satisfy 0 <= min_wait <= max_wait <= one day")
    arrdelay, depdelay = (
        ("arrdelay", "depdelay") if "delay" in extra_keys else ("0", "0")
    )
    unpivot_expr = f"""stack(2,
        dest, origin, lands, {arrdelay}, true,
        origin, dest, leaves, {depdelay}, false
    ) AS (airport, other_end, minute, delay, landing)"""
    legs = _explode_legs_by_day(flights.filter(all_not_null("uniquecarrier")), max_wait)
    partition_keys = ["uniquecarrier", "day", "part"]
    # Use 25% more tasks to allow for the extra ``part`` column in every key and for uneven days.
    row_count = flights.count() * 5 // 4
    return (
        repartition_by_row_count(legs, partition_keys, row_count)
        .selectExpr(*partition_keys, unpivot_expr)
        .filter(all_not_null("minute"))
        .groupBy(*_HUB_DAY_KEY, "part", "other_end", "minute", *extra_keys)
        .agg(
            F.expr("count_if(landing) AS arrivals"),
            F.expr("count_if(NOT landing) AS departures"),
        )
    )


def _explode_legs_by_day(flights: DataFrame, max_wait: int) -> DataFrame:
    """Emit one row per leg for each ``day`` and ``part`` in which it departs or arrives.

    Early departures are also copied to the previous day, with times past midnight, because that
    day's arrivals can connect to them. ``part`` is an airport hash for skewed carriers, otherwise 0.
    """
    is_skewed = F.col("uniquecarrier").isin(_find_skewed_carriers(flights))
    explode_expr = f"""stack(3,
        day, origin_part, leaves, if(whole, lands, NULL), depdelay, if(whole, arrdelay, NULL),
        day + lands DIV {MINUTES_PER_DAY}, dest_part,
            NULL, if(whole, NULL, lands % {MINUTES_PER_DAY}), NULL, arrdelay,
        day - 1, origin_part, leaves + {MINUTES_PER_DAY}, NULL, depdelay, NULL
    ) AS (day, part, leaves, lands, depdelay, arrdelay)"""
    return (
        scheduled_legs(flights, "arrdelay", "depdelay")
        .withColumn("day", F.unix_date("flight_date").cast("bigint"))
        .withColumn("origin_part", F.when(is_skewed, F.hash("origin")).otherwise(0))
        .withColumn("dest_part", F.when(is_skewed, F.hash("dest")).otherwise(0))
        .withColumn(
            "whole", F.expr(f"origin_part = dest_part AND lands < {MINUTES_PER_DAY}")
        )
        .selectExpr("uniquecarrier", "origin", "dest", explode_expr)
        .filter(all_not_null("lands") | (F.col("leaves") < MINUTES_PER_DAY + max_wait))
    )


def _find_skewed_carriers(flights: DataFrame) -> list[str]:
    """Return the carriers for which a single day fills about a quarter of a task or more."""
    carrier_day_key = ["uniquecarrier", "year", "month", "dayofmonth"]
    skewed_keys = find_skewed_keys(flights, carrier_day_key, sizing.ROWS_PER_TASK // 4)
    return [
        row.uniquecarrier
        for row in skewed_keys.frame.select("uniquecarrier").distinct().collect()
    ]
