"""Incremental sessionization of severe departure delays into episodes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.functions.calendar import is_valid_time, minute_of_day
from skylag.functions.columns import all_not_null
from skylag.operators.filters import filter_valid_dates
from skylag.plans.lineage import checkpoint
from skylag.streaming.live_table import LiveTable
from skylag.warehouse.versioned_table import VersionedTable

_EPISODE_COLUMNS = {
    "origin": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "flights": "bigint",
    "worst_delay": "int",
    "end_year": "int",
}


class DelayEpisodes(LiveTable):
    """Episodes (sessions) of departures delayed by at least ``min_delay`` minutes, per origin.

    An episode continues while each scheduled departure is within ``max_gap`` minutes of the
    previous one. Spark's session windows require a watermark and would drop a late event that
    bridges two old episodes, so each batch is merged with the stored episodes instead. Only the
    ``end_year`` partitions that the batch could affect are rewritten.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_delay: int = 60, max_gap: int = 120
    ) -> None:
        super().__init__(spark, path)
        self._min_delay = min_delay
        self._max_gap = max_gap
        self.table = VersionedTable(
            spark, f"{path}/episodes", _EPISODE_COLUMNS, ["end_year"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_severe = F.col("depdelay") >= self._min_delay
        events = filter_valid_dates(
            stream_df.filter(
                all_not_null("origin") & is_valid_time("crsdeptime") & is_severe
            )
        )
        minute = minute_of_day("crsdeptime").alias("minute")
        return events.select("origin", "flight_date", minute, "depdelay")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_applied(batch_id):
            return
        first_affected_year = F.year(F.min("started_at") - self._gap())
        intervals = checkpoint(self._pieces(batch_df), first_year=first_affected_year)
        if not intervals.row_count:
            return
        affected_partitions = {
            part
            for part in self.table.partitions
            if part[0] >= intervals.metrics["first_year"]
        }
        existing_df = self.table.read(affected_partitions).drop("end_year")
        episodes = self._joined_up(existing_df.unionByName(intervals.frame))
        compacted_df = self.table.compacted(
            episodes.withColumn("end_year", F.year("ended_at"))
        )
        self.table.commit(
            compacted_df, replacing=affected_partitions, batch_id=batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("end_year")

    def _gap(self) -> Column:
        return F.make_dt_interval(mins=F.lit(self._max_gap))

    def _pieces(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate events into one interval per origin, day and time bucket.

        Events in a bucket are at most ``max_gap`` apart, so they always belong to the same episode.
        This leaves only a few rows per origin and day, regardless of the number of flights.
        """

        def minute_to_timestamp(minute: Column) -> Column:
            return F.col("flight_date").cast("timestamp_ntz") + F.make_dt_interval(
                mins=minute
            )

        time_bucket = F.floor(F.col("minute") / (self._max_gap + 1)).alias("slot")
        intervals = events.groupBy("origin", "flight_date", time_bucket).agg(
            minute_to_timestamp(F.min("minute")).alias("started_at"),
            minute_to_timestamp(F.max("minute")).alias("ended_at"),
            F.count("*").alias("flights"),
            F.max("depdelay").alias("worst_delay"),
        )
        return intervals.drop("flight_date", "slot")

    def _joined_up(self, intervals: DataFrame) -> DataFrame:
        """Merge each origin's intervals that overlap or are at most ``max_gap`` minutes apart."""
        window = Window.partitionBy("origin").orderBy("started_at", "ended_at")
        previous_max_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "after_gap", F.col("started_at") > previous_max_end + self._gap()
            )
            .withColumn("episode", F.count_if("after_gap").over(window))
            .groupBy("origin", "episode")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("flights").alias("flights"),
                F.max("worst_delay").alias("worst_delay"),
            )
            .drop("episode")
        )
