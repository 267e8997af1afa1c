"""Streaming job that maintains the flight network's table of services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.calendar import flight_date
from skylag.network.graphs import flights_to_edges
from skylag.operators.joins import null_safe_join
from skylag.operators.lookups import airport_lookup, carrier_code_lookup
from skylag.plans.lineage import checkpoint
from skylag.streaming.live_table import LiveTable
from skylag.warehouse.versioned_table import VersionedTable

_SERVICE_KEY_COLUMNS = {
    "src": "string",
    "dst": "string",
    "uniquecarrier": "string",
    "flightnum": "bigint",
}
_REGISTRY_COLUMNS = {**_SERVICE_KEY_COLUMNS, "first_date": "date", "last_date": "date"}


class ServiceRegistry(LiveTable):
    """First and last flight date of each service whose carrier and destination are in the lookups.

    The number of services is unbounded, so they are not kept in streaming state. Each batch appends
    only the services that are new or whose date range it extends. A service's rows are merged on
    read, and permanently when small appends are compacted.
    """

    def __init__(
        self, spark: SparkSession, path: str, carriers: DataFrame, airports: DataFrame
    ) -> None:
        super().__init__(spark, path)
        self._lookups = [carrier_code_lookup(carriers), airport_lookup(airports, "dst")]
        self.table = VersionedTable(spark, f"{path}/services", _REGISTRY_COLUMNS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        services = flights_to_edges(stream_df).select(
            *_SERVICE_KEY_COLUMNS, flight_date().alias("first_date")
        )
        return services.withColumn("last_date", F.col("first_date"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        date_ranges = _merge_date_ranges(batch_df)
        for lookup in self._lookups:
            date_ranges = lookup.keep_known(date_ranges)
        incoming = checkpoint(date_ranges)
        keys = incoming.join_side.select(*_SERVICE_KEY_COLUMNS)
        existing_df = _merge_date_ranges(
            null_safe_join(
                self.table.read(), keys, list(_SERVICE_KEY_COLUMNS), "left_semi"
            )
        )
        merged_df = _merge_date_ranges(existing_df.unionByName(incoming.frame))
        changed_df = null_safe_join(
            merged_df, existing_df, list(_REGISTRY_COLUMNS), "left_anti"
        )
        self.table.append(changed_df, combine=_merge_date_ranges)

    def read(self) -> DataFrame:
        return _merge_date_ranges(self.table.read())


def _merge_date_ranges(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*_SERVICE_KEY_COLUMNS).agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")
    )
