"""A persisted flight table that supports merging corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.columns import all_not_null
from skylag.operators.skew import skew_safe_left_join
from skylag.plans.lineage import checkpoint
from skylag.plans.sessions import run_concurrently
from skylag.schema import CORE_COLUMNS, FLIGHT_KEY, FLIGHT_UPDATES, TYPED_FLIGHTS
from skylag.warehouse import updates as rules
from skylag.warehouse.versioned_table import VersionedTable

_KEY_COLUMNS = list(FLIGHT_KEY)
_COLUMNS = TYPED_FLIGHTS | rules.PRECEDENCE_COLUMNS | {"withdrawn": "boolean"}
_REJECTED_COLUMNS = FLIGHT_UPDATES | rules.RECEIPT_MONTH_COLUMNS | {"reason": "string"}
# Flight columns that updates do not include.
_DETAIL_COLUMNS = [name for name in TYPED_FLIGHTS if name not in CORE_COLUMNS]


class CorrectedFlights:
    """A merge-on-read flight table in which a key's latest update supersedes all its other rows.

    A merge only appends newer updates, so its cost is proportional to the changes. Reads filter out
    superseded rows, and ``compact`` removes them permanently. Corrected rows keep their update
    metadata and withdrawals are kept as tombstones, so merging an older update is a no-op.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.table = VersionedTable(
            spark, f"{path}/flights", _COLUMNS, ["year", "month"]
        )
        self.quarantine = VersionedTable(
            spark,
            f"{path}/quarantine",
            _REJECTED_COLUMNS,
            list(rules.RECEIPT_MONTH_COLUMNS),
        )

    def create(self, flights: DataFrame) -> None:
        """Load typed flights as the initial snapshot. If not called, the table starts empty."""
        if self.table.version:
            raise FileExistsError("the flight table has been created already")
        self.table.load(rules.with_default_update_columns(flights))

    def merge(self, updates: DataFrame) -> None:
        """Apply raw updates and quarantine the invalid ones with a rejection reason.

        Merging is idempotent, so a failed batch can safely be retried.
        """
        steps = {
            "apply": lambda: self._apply(updates),
            "reject": lambda: self._reject(updates),
        }
        run_concurrently(self._spark, steps)

    def read(self) -> DataFrame:
        """Return the current flights' core columns. ``update_id`` is null for uncorrected rows."""
        current = _resolve_latest_versions(self.table.read().drop(*_DETAIL_COLUMNS))
        return current.filter("NOT withdrawn").select(*CORE_COLUMNS, "update_id")

    def flights(self) -> DataFrame:
        """Return the current flights with all columns, for use in any analysis.

        Columns that updates do not include are filled from an original row with the same key, if any.
        """
        return (
            _resolve_latest_versions(self.table.read())
            .filter("NOT withdrawn")
            .select(*TYPED_FLIGHTS)
        )

    def compact(self, year: int, month: int) -> None:
        """Rewrite one month's partition, dropping rows superseded by corrections."""
        current = _resolve_latest_versions(self.table.read({(year, month)}))
        self.table.commit(self.table.compacted(current), replacing={(year, month)})

    def _apply(self, updates: DataFrame) -> None:
        candidates = self.table.stage(rules.get_latest_valid_updates(updates))
        existing_updates = self.table.read_touched(candidates).filter(
            all_not_null("update_id")
        )
        latest_applied = rules.get_latest_per_key(
            existing_updates.join(candidates.join_side, _KEY_COLUMNS, "left_semi")
        )
        null_details = dict.fromkeys(_DETAIL_COLUMNS, F.lit(None))
        self.table.append(
            rules.filter_newer_updates(candidates.frame, latest_applied).withColumns(
                null_details
            )
        )

    def _reject(self, updates: DataFrame) -> None:
        with_reason = rules.with_receipt_month(updates).withColumn(
            "reason", rules.rejection_reason()
        )
        rejected = self.quarantine.stage(
            with_reason.filter(all_not_null("reason")).distinct()
        )
        already_quarantined = self.quarantine.read_touched(rejected)
        self.quarantine.append(
            rejected.frame.join(already_quarantined, "update_id", "left_anti")
        )


def _resolve_latest_versions(stored: DataFrame) -> DataFrame:
    """Return the latest correction for each corrected key and the original rows for other keys."""
    latest_updates = checkpoint(
        rules.get_latest_per_key(stored.filter(all_not_null("update_id")))
    )
    corrected_keys = latest_updates.subset(
        latest_updates.frame.select(*_KEY_COLUMNS, F.lit(True).alias("corrected"))
    )
    salted = stored.withColumn("lane", F.spark_partition_id())
    flagged = skew_safe_left_join(
        salted, corrected_keys, _KEY_COLUMNS, "lane", unique=True
    )
    uncorrected = flagged.filter("corrected IS NULL")
    corrected = latest_updates.frame
    if set(_DETAIL_COLUMNS) <= set(stored.columns):
        max_details = F.max(F.struct(*_DETAIL_COLUMNS)).alias("details")
        details = flagged.filter("corrected").groupBy(*_KEY_COLUMNS).agg(max_details)
        corrected = corrected.join(details, _KEY_COLUMNS).select("*", "details.*")
    return uncorrected.select(stored.columns).union(corrected.select(stored.columns))
