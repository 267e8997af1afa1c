"""Named queries that compute the estimates from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from skylag.estimates import summaries
from skylag.estimates.sampling import estimate_carrier_delay
from skylag.plans.workspace import new_scratch_path
from skylag.sources.sinks import Publisher
from skylag.sources.tables import load_flights


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and tail percentiles of arrival delay per destination and carrier."""
    return summaries.compute_delay_percentiles(load_flights(spark, data_dir))


def approx_distinct_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct services and aircraft per origin airport."""
    return summaries.estimate_distinct_services(load_flights(spark, data_dir))


def approx_frequent_late_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that each account for at least 0.1% of all late arrivals."""
    return summaries.find_frequent_late_routes(
        load_flights(spark, data_dir), one_in=1000
    )


def sampled_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's average delay from a sample of 1,000 of its late arrivals."""
    publisher = Publisher(new_scratch_path(spark, "late-arrival-sample"))
    return estimate_carrier_delay(load_flights(spark, data_dir), publisher, size=1000)
