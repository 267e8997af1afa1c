"""Named queries for SQL access and result publishing over a directory of Parquet tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.delays.queries import east_coast_departure_delay
from skylag.plans.lineage import checkpoint
from skylag.plans.workspace import new_scratch_path
from skylag.sources.sinks import Publisher
from skylag.sources.tables import FlightTables
from skylag.sources.views import run_sql

LATE_TRAFFIC_PER_STATE = """
    WITH per_destination AS (
        SELECT dest, count(*) AS flights, 0 AS late_arrivals, 0 AS late_departures
        FROM flights GROUP BY dest
        UNION ALL
        SELECT dest, 0, count(*), 0 FROM late_arrivals GROUP BY dest
        UNION ALL
        SELECT dest, 0, 0, count(*) FROM late_departures GROUP BY dest
    )
    SELECT state,
           sum(flights) AS flights,
           sum(late_arrivals) AS late_arrivals,
           sum(late_departures) AS late_departures
    FROM per_destination JOIN airports ON iata = dest
    GROUP BY state
"""


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights, late arrivals and late departures per destination state using Spark SQL."""
    return run_sql(FlightTables.load(spark, data_dir), LATE_TRAFFIC_PER_STATE)


def write_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the east coast departure delays as Parquet, JSON and CSV, and read all three back."""
    result_df = checkpoint(east_coast_departure_delay(spark, data_dir)).frame
    output_dir = new_scratch_path(spark, "east-coast-departure-delay")
    published_dfs = [
        Publisher(output_dir, sink_format, mode="overwrite")
        .publish(sink_format, result_df)
        .select(F.lit(sink_format).alias("sink_format"), "*")
        for sink_format in ("parquet", "json", "csv")
    ]
    return reduce(DataFrame.union, published_dfs)
