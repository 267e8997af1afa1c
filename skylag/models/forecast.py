"""Forecast each airport's monthly share of late arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.calendar import is_valid_month
from skylag.functions.columns import all_not_null
from skylag.plans.lineage import checkpoint


def backtest_late_shares(
    flights: DataFrame,
    first_test_year: int,
    *,
    prior_flights: float = 150.0,
    decay: float = 0.3,
) -> DataFrame:
    """Return actual and forecast late shares per destination and month from ``first_test_year`` on.

    The forecast uses only earlier years and refines the overall share in three steps: by calendar
    month, by the airport's performance in neighbouring months, and by the airport's history in that
    month. Each step shrinks towards the previous estimate, weighted as ``prior_flights`` flights,
    so small samples have little effect. A neighbouring month's weight is multiplied by ``decay``
    for each additional month of distance.
    """
    is_train = F.col("year") < first_test_year
    monthly_counts = checkpoint(
        flights.filter(all_not_null("dest", "year", "arrdelay") & is_valid_month())
        .groupBy("dest", "year", "month")
        .agg(F.expr("count(*) AS flights"), F.expr("count_if(arrdelay > 0) AS late")),
        overall=F.sum(F.when(is_train, F.col("late")))
        / F.sum(F.when(is_train, F.col("flights"))),
    )
    history_df = (
        monthly_counts.frame.filter(is_train)
        .groupBy("dest", "month")
        .agg(F.sum("flights").alias("past_flights"), F.sum("late").alias("past_late"))
    )

    def smoothed_residual(baseline: Column, weight: Column) -> Column:
        residual = F.sum(
            weight * (F.col("past_late") - F.col("past_flights") * baseline)
        )
        return residual / (F.sum(weight * F.col("past_flights")) + prior_flights)

    overall_share = F.coalesce(F.lit(monthly_counts.metrics["overall"]), F.lit(0.5))
    seasonal_df = history_df.groupBy("month").agg(
        smoothed_residual(overall_share, F.lit(1)).alias("season")
    )
    seasonal_share = overall_share + F.col("season")

    decay_weight = F.pow(F.lit(decay), F.expr("least(ahead, 12 - ahead) - 1"))
    local_effects_df = (
        history_df.join(seasonal_df, "month")
        .withColumn("ahead", F.expr("explode(sequence(1, 11))"))
        .groupBy("dest", F.expr("(month + ahead - 1) % 12 + 1 AS month"))
        .agg(smoothed_residual(seasonal_share, decay_weight).alias("local"))
    )
    prior_share = F.greatest(
        F.lit(0.0), F.least(F.lit(1.0), seasonal_share + F.col("local"))
    )
    smoothed_late_count = F.col("past_late") + prior_flights * prior_share
    return (
        monthly_counts.frame.filter(~is_train)
        .join(history_df, ["dest", "month"], "left")
        .join(local_effects_df, ["dest", "month"], "left")
        .join(seasonal_df, "month", "left")
        .fillna(0)
        .select(
            "dest",
            "year",
            "month",
            "flights",
            F.try_divide("late", "flights").alias("actual_share"),
            (smoothed_late_count / (F.col("past_flights") + prior_flights)).alias(
                "forecast_share"
            ),
        )
    )
