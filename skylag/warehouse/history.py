"""Full version history of flight records, for point-in-time reads by reported time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.columns import all_not_null
from skylag.operators.running import add_running_aggregate
from skylag.operators.skew import skew_safe_left_join
from skylag.plans.lineage import checkpoint
from skylag.schema import CORE_COLUMNS, FLIGHT_KEY, TYPED_FLIGHTS
from skylag.warehouse.updates import (
    PRECEDENCE_COLUMNS,
    filter_valid_updates,
    with_default_update_columns,
)
from skylag.warehouse.versioned_table import VersionedTable

_COLUMNS = {name: TYPED_FLIGHTS[name] for name in CORE_COLUMNS} | PRECEDENCE_COLUMNS
_COLUMNS["withdrawn"] = "boolean"


class FlightHistory:
    """An append-only table of the original flights and every valid update, each stored once.

    A version's end time is derived at read time rather than stored, so a late-arriving update that
    falls between two existing versions only needs to be appended.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, f"{path}/versions", _COLUMNS, ["year", "month"]
        )

    def create(self, flights: DataFrame) -> None:
        """Load typed flights as the initial versions."""
        if self.table.version:
            raise FileExistsError("the history has been created already")
        self.table.load(with_default_update_columns(flights))

    def apply(self, updates: DataFrame) -> None:
        """Append the raw updates that are valid and not already stored."""
        staged_updates = self.table.stage(
            filter_valid_updates(updates).select(*_COLUMNS).distinct()
        )
        existing_updates = self.table.read_touched(staged_updates).filter(
            all_not_null("update_id")
        )
        self.table.append(
            staged_updates.frame.join(existing_updates, "update_id", "left_anti")
        )

    def read(self) -> DataFrame:
        """Return each version with ``update_id``, ``valid_from``, ``valid_to`` and ``replaced_by``.

        A withdrawal closes the previous version but is not returned as a version itself.
        """
        stored = self.table.read()
        precedence = F.struct(*PRECEDENCE_COLUMNS)
        updates = stored.filter(all_not_null("update_id"))
        updates_with_successor = add_running_aggregate(
            updates,
            "min",
            precedence,
            group=FLIGHT_KEY,
            band=F.expr("coalesce(-unix_date(to_date(reported_at)), 2147483647)"),
            order=[F.desc(name) for name in PRECEDENCE_COLUMNS],
            alias="successor",
        )
        first_updates = checkpoint(
            updates.groupBy(*FLIGHT_KEY).agg(F.min(precedence).alias("successor"))
        )
        salted_originals = stored.filter("update_id IS NULL").withColumn(
            "lane", F.spark_partition_id()
        )
        originals = skew_safe_left_join(
            salted_originals, first_updates, FLIGHT_KEY, spread_by="lane", unique=True
        ).drop("lane")
        return originals.unionByName(
            updates_with_successor.filter("NOT withdrawn")
        ).selectExpr(
            *CORE_COLUMNS,
            "update_id",
            "reported_at AS valid_from",
            "successor.reported_at AS valid_to",
            "successor.update_id AS replaced_by",
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the flights as of ``timestamp``. Undated updates are effective from the start."""
        cutoff = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
        has_started = F.isnull("valid_from") | (F.col("valid_from") <= cutoff)
        not_superseded = F.isnull("replaced_by") | (F.col("valid_to") > cutoff)
        return (
            self.read()
            .filter(has_started & not_superseded)
            .select(*CORE_COLUMNS, "update_id")
        )
