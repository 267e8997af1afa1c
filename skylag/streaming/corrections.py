"""Streaming jobs for the correction feed, which has late, duplicate and out-of-order records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.plans.lineage import checkpoint
from skylag.schema import FLIGHT_KEY, FLIGHT_UPDATES
from skylag.streaming.live_table import LiveTable
from skylag.warehouse.corrected_flights import CorrectedFlights
from skylag.warehouse.updates import RECEIPT_MONTH_COLUMNS, with_receipt_month
from skylag.warehouse.versioned_table import VersionedTable

_COUNT_CONDITIONS = {
    "timely_updates": "standing = 'timely'",
    "overdue_updates": "standing = 'overdue'",
    "withdrawals": "standing = 'timely' AND change_kind <=> 'D'",
}

_DAILY_KEY_COLUMNS = {
    "report_year": "int",
    "report_date": "date",
    "uniquecarrier": "string",
}
_SEEN_UPDATE_COLUMNS = {
    "report_year": "int",
    "report_month": "int",
    "update_id": "bigint",
}


class DailyUpdateCounts(LiveTable):
    """Counts of timely updates, overdue updates and timely withdrawals per report date and carrier.

    An update is overdue if it was received more than ``grace_hours`` after it was reported. Overdue
    and undated updates are also written to the ``set_aside`` quarantine table.

    A message may be redelivered at any time, so deduplication ids can never expire. They are stored
    in a table rather than in streaming state, which would grow without bound. A redelivered message
    is an exact duplicate, so each batch only scans the partitions for its own report months. Each
    batch appends partial counts, which are summed on read.
    """

    def __init__(self, spark: SparkSession, path: str, grace_hours: int = 24) -> None:
        super().__init__(spark, path)
        self._grace_hours = grace_hours
        self._seen = VersionedTable(
            spark, f"{path}/seen", _SEEN_UPDATE_COLUMNS, ["report_year", "report_month"]
        )
        self.table = VersionedTable(
            spark,
            f"{path}/daily_counts",
            _DAILY_KEY_COLUMNS | dict.fromkeys(_COUNT_CONDITIONS, "bigint"),
            ["report_year"],
        )
        quarantine_columns = (
            FLIGHT_UPDATES | RECEIPT_MONTH_COLUMNS | {"standing": "string"}
        )
        self.set_aside = VersionedTable(
            spark, f"{path}/set_aside", quarantine_columns, list(RECEIPT_MONTH_COLUMNS)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        deadline = F.col("reported_at") + F.make_dt_interval(
            hours=F.lit(self._grace_hours)
        )
        status = (
            F.when(F.isnull("reported_at"), "undated")
            .when(F.col("received_at") > deadline, "overdue")
            .otherwise("timely")
        )
        return with_receipt_month(stream_df).withColumns(
            {
                "standing": status,
                "report_date": F.to_date("reported_at"),
                "report_year": F.year("reported_at"),
                "report_month": F.month("reported_at"),
            }
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Count new updates, recording their ids last so a retried batch finds the same ones."""
        staged = self._seen.stage(batch_df.distinct())
        new_updates = checkpoint(
            staged.frame.join(self._seen.read_touched(staged), "update_id", "left_anti")
        )
        if not new_updates.row_count:
            return
        if not self.set_aside.has_applied(batch_id):
            self.set_aside.append(
                new_updates.frame.filter("standing != 'timely'"), batch_id=batch_id
            )
        if not self.table.has_applied(batch_id):
            self.table.append(
                _count_updates(new_updates.frame),
                batch_id=batch_id,
                combine=_sum_counts,
            )
        self._seen.append(new_updates.frame)

    def read(self) -> DataFrame:
        return _sum_counts(self.table.read()).drop("report_year")


class LatestFlightState(LiveTable):
    """The current version of every flight that has been corrected and not withdrawn.

    Each batch is merged into an initially empty ``CorrectedFlights`` table.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.flights = CorrectedFlights(spark, path)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.flights.merge(batch_df)

    def read(self) -> DataFrame:
        return self.flights.read().select(
            *FLIGHT_KEY, "update_id", "dest", "arrdelay", "depdelay"
        )


def _count_updates(updates: DataFrame) -> DataFrame:
    indicator_exprs = [
        f"bigint({condition}) AS {name}"
        for name, condition in _COUNT_CONDITIONS.items()
    ]
    return _sum_counts(
        updates.filter("standing != 'undated'").selectExpr(
            *_DAILY_KEY_COLUMNS, *indicator_exprs
        )
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_DAILY_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_CONDITIONS)
    )
