"""Streaming delay aggregations. State is bounded by the number of airport-months or routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.calendar import month_label
from skylag.functions.columns import all_not_null
from skylag.operators.filters import filter_delayed
from skylag.operators.lookups import carrier_code_lookup
from skylag.operators.ranking import top_k
from skylag.streaming.live_table import LiveTable
from skylag.warehouse.versioned_table import VersionedTable

_MONTHLY_COLUMNS = {
    "dest": "string",
    "month": "int",
    "month_name": "string",
    "late_flights": "bigint",
    "average_arrival_delay": "double",
}

_LEADERBOARD_COLUMNS = {
    "position": "int",
    "origin": "string",
    "dest": "string",
    "late_flights": "bigint",
    "delay_minutes": "bigint",
    "average_arrival_delay": "double",
}


class MonthlyAirportDelay(LiveTable):
    """Count and mean delay of late arrivals per destination and month, across all years.

    A flight is counted once per matching row in the static ``carriers`` lookup table.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, carriers: DataFrame) -> None:
        super().__init__(spark, path)
        self._carriers = carriers
        self.table = VersionedTable(spark, f"{path}/monthly_delay", _MONTHLY_COLUMNS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        delayed_df = filter_delayed(
            stream_df.filter(all_not_null("dest")), "arrdelay"
        ).withColumn("flights", F.lit(1))
        return (
            carrier_code_lookup(self._carriers)
            .scale(delayed_df, ["flights", "arrdelay"])
            .groupBy("dest", "month")
            .agg(
                F.expr("sum(flights) AS late_flights"),
                F.expr("sum(arrdelay) / sum(flights) AS average_arrival_delay"),
            )
            .withColumn("month_name", month_label())
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, ["dest", "month"], batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class RouteDelayLeaderboard(LiveTable):
    """The top ``size`` routes by total arrival delay.

    Totals are maintained for all routes, so delay accumulated while a route is unranked still
    counts. Each batch commits the leaderboard as a new version of ``table``.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, path: str, size: int = 10) -> None:
        super().__init__(spark, path)
        self._size = size
        self.table = VersionedTable(spark, f"{path}/board", _LEADERBOARD_COLUMNS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_delayed(stream_df.filter(all_not_null("origin", "dest")), "arrdelay")
            .groupBy("origin", "dest")
            .agg(
                F.count("*").alias("late_flights"),
                F.sum("arrdelay").alias("delay_minutes"),
            )
            .withColumn(
                "average_arrival_delay", F.try_divide("delay_minutes", "late_flights")
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        top_routes = top_k(
            batch_df,
            [F.desc("delay_minutes"), F.asc("origin"), F.asc("dest")],
            self._size,
        )
        self.table.commit(
            top_routes, replacing=self.table.partitions, batch_id=batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read()
