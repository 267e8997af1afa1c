"""A persisted summary of late arrivals, updated incrementally as corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.operators.filters import filter_delayed
from skylag.plans.lineage import Checkpoint, checkpoint
from skylag.schema import FLIGHT_KEY, TYPED_FLIGHTS
from skylag.warehouse.updates import (
    PRECEDENCE_COLUMNS,
    filter_newer_updates,
    get_latest_valid_updates,
)
from skylag.warehouse.versioned_table import VersionedTable

_GROUP_KEY = ["uniquecarrier", "year", "month"]

_TOTALS_COLUMNS = {
    **{name: TYPED_FLIGHTS[name] for name in _GROUP_KEY},
    "filed_flights": "bigint",
    "filed_minutes": "bigint",
    "flights_change": "bigint",
    "minutes_change": "bigint",
}

_BASELINE_COLUMNS = {
    **{name: TYPED_FLIGHTS[name] for name in FLIGHT_KEY},
    "day": "int",
    "filed_flights": "bigint",
    "filed_minutes": "bigint",
}

_DELTA_COLUMNS = {
    **{name: TYPED_FLIGHTS[name] for name in FLIGHT_KEY},
    **PRECEDENCE_COLUMNS,
    "flights_change": "bigint",
    "minutes_change": "bigint",
}


class CarrierDelaySummary:
    """Late arrivals and their mean delay per carrier, year and month, including corrections.

    ``filed`` holds the baseline late flights and minutes per flight key, before any correction, so
    the source flights never need to be read again. ``effects`` holds the delta from the baseline for
    each corrected key's latest update. ``totals`` holds each group's baseline and summed deltas.
    Values are overwritten rather than incremented, so a batch is idempotent and can be retried after
    a failure at any point.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.filed = VersionedTable(
            spark, f"{path}/filed", _BASELINE_COLUMNS, ["year", "month", "day"]
        )
        self.totals = VersionedTable(spark, f"{path}/totals", _TOTALS_COLUMNS, ["year"])
        self.effects = VersionedTable(
            spark, f"{path}/effects", _DELTA_COLUMNS, ["year", "month"]
        )

    def create(self, flights: DataFrame, *, by_day: bool = True) -> None:
        """Build the baseline from typed flights, partitioned so that a batch reads only its days.

        If batches will span whole months, use ``by_day=False`` to write fewer, larger files.
        """
        if self.totals.version:
            raise FileExistsError("the summary has been created already")
        day = F.col("dayofmonth") if by_day else F.lit(None).cast("int")
        baseline = _aggregate_late_totals(flights).withColumn("day", day)
        self.filed.commit(
            self.filed.compacted(baseline), replacing=self.filed.partitions
        )
        sums = [F.sum(name).alias(name) for name in ("filed_flights", "filed_minutes")]
        group_totals = self.filed.read().groupBy(*_GROUP_KEY).agg(*sums)
        initial_totals = group_totals.selectExpr(
            "*", "0L AS flights_change", "0L AS minutes_change"
        )
        self.totals.commit(self.totals.compacted(initial_totals))

    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of raw updates, upserting only the groups whose totals change."""
        candidates = self.effects.stage(get_latest_valid_updates(updates))
        newer_updates = checkpoint(
            filter_newer_updates(
                candidates.frame, self.effects.read_touched(candidates)
            ),
            days=F.collect_set(F.struct("year", "month", "dayofmonth")),
        )
        if newer_updates.row_count:
            self.effects.upsert(self._effects_of(newer_updates), FLIGHT_KEY)
        self.totals.upsert(self._changed_totals(candidates), _GROUP_KEY)

    def read(self) -> DataFrame:
        """Return the current summary for groups with at least one late arrival."""
        current = self.totals.read().selectExpr(
            *_GROUP_KEY,
            "filed_flights + flights_change AS late_flights",
            "try_divide(filed_minutes + minutes_change, late_flights) AS average_arrival_delay",
        )
        return current.filter("late_flights > 0")

    def _effects_of(self, newer_updates: Checkpoint) -> DataFrame:
        join_key = list(FLIGHT_KEY)
        partitions = {
            (*year_month, day)
            for *year_month, update_day in newer_updates.metrics["days"]
            for day in (update_day, None)
        }
        baseline = self.filed.read(partitions).join(
            newer_updates.join_side, join_key, "left_semi"
        )
        return (
            newer_updates.frame.join(baseline, join_key, "left")
            .withColumn("late", F.expr("NOT withdrawn AND arrdelay > 0"))
            .selectExpr(
                *join_key,
                *PRECEDENCE_COLUMNS,
                "if(late, 1, 0) - coalesce(filed_flights, 0) AS flights_change",
                "if(late, arrdelay, 0) - coalesce(filed_minutes, 0) AS minutes_change",
            )
        )

    def _changed_totals(self, candidates: Checkpoint) -> DataFrame:
        delta_columns = ["flights_change", "minutes_change"]
        stored_totals = self.totals.read().withColumnsRenamed(
            {name: f"old_{name}" for name in delta_columns}
        )
        return (
            self.effects.read_touched(candidates)
            .groupBy(*_GROUP_KEY)
            .agg(*(F.sum(name).alias(name) for name in delta_columns))
            .join(stored_totals, _GROUP_KEY, "left")
            .fillna(0)
            .filter(
                "flights_change != old_flights_change OR minutes_change != old_minutes_change"
            )
        )


def _aggregate_late_totals(flights: DataFrame) -> DataFrame:
    return (
        filter_delayed(flights, "arrdelay")
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.count("*").alias("filed_flights"),
            F.sum("arrdelay").alias("filed_minutes"),
        )
    )
