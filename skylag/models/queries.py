"""Named queries that run the models on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from skylag.models.forecast import backtest_late_shares
from skylag.models.lateness import backtest_lateness
from skylag.models.regression import fit_arrival_delay_models
from skylag.models.seasons import cluster_season_profiles
from skylag.plans.workspace import new_scratch_path
from skylag.presets import STUDY_YEAR
from skylag.sources.tables import load_flights


def late_arrival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flight's late-arrival probability from 2008 on, training on earlier years."""
    model_path = new_scratch_path(spark, "lateness-model")
    return backtest_lateness(load_flights(spark, data_dir), STUDY_YEAR, model_path)


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay, taxi-out time and distance for each carrier."""
    return fit_arrival_delay_models(load_flights(spark, data_dir), min_flights=30)


def airport_season_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports into four groups with similar seasonal delay patterns."""
    return cluster_season_profiles(load_flights(spark, data_dir), k=4)


def airport_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's forecast and actual monthly share of late arrivals from 2008 on."""
    return backtest_late_shares(load_flights(spark, data_dir), STUDY_YEAR)
