"""Predict a flight's probability of arriving late from features known at booking time."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.calendar import hour_of_day
from skylag.functions.columns import all_not_null
from skylag.plans.lineage import checkpoint

_FEATURES = ["dep_hour", "month", "dayofweek", "uniquecarrier", "origin", "dest"]
_INTERCEPT = ""
# The solver holds a few vectors of this length in memory on every node.
_MAX_EFFECTS = 5_000_000


@dataclass(frozen=True)
class LatenessModel:
    """A logistic regression with one coefficient per hour, month, weekday, carrier and airport.

    The model is stored as a DataFrame. Each row of ``effects`` holds one feature value and its
    ``effect`` on the log-odds of being late; the row with all features null holds the intercept.
    Null and unseen values have no effect.
    """

    effects: DataFrame

    @classmethod
    def train(
        cls, flights: DataFrame, penalty: float = 30.0, max_passes: int = 1000
    ) -> LatenessModel:
        """Fit the model to convergence on flights with a non-null arrival delay.

        Flights with the same features and label are first aggregated into one weighted row, so the
        solver iterates over distinct combinations rather than individual flights. An error is
        raised if it does not converge within ``max_passes``. ``penalty`` is the precision of a
        normal prior on each effect (L2 regularisation), which shrinks low-traffic airports towards
        the average.
        """
        spark = flights.sparkSession
        features_df = _add_features(flights.filter(all_not_null("arrdelay")))
        counts_df = features_df.groupBy(
            *_FEATURES, F.expr("double(arrdelay > 0) AS label")
        ).count()
        # One all-null pseudo-observation per class keeps the fit finite on single-class/empty data.
        prior_df = spark.range(2, numPartitions=1).selectExpr(
            "double(id) AS label", "1L AS count"
        )
        train_set = checkpoint(
            counts_df.unionByName(prior_df, allowMissingColumns=True), n=F.sum("count")
        )

        categories = checkpoint(_explode_feature_values(train_set.frame))
        if categories.row_count > _MAX_EFFECTS:
            raise ValueError(
                f"the features have more than {_MAX_EFFECTS} different values"
            )
        terms = sorted(row.term for row in categories.frame.select("term").collect())
        encoder = CountVectorizerModel.from_vocabulary(terms, "terms", "features")
        model = LogisticRegression(
            weightCol="count",
            regParam=penalty / train_set.metrics["n"],
            standardization=False,
            maxIter=max_passes,
        ).fit(encoder.transform(train_set.frame.withColumn("terms", _feature_terms())))
        if model.summary.totalIterations >= max_passes:
            raise RuntimeError(
                f"the lateness model has not converged after {max_passes} passes"
            )

        term_effects = dict(zip(terms, model.coefficients.toArray())) | {
            _INTERCEPT: model.intercept
        }
        effects = pa.table(
            {"term": list(term_effects), "effect": list(term_effects.values())}
        )
        return cls(
            categories.frame.join(spark.createDataFrame(effects), "term").drop("term")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LatenessModel:
        """Load a model written by ``save``."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Write the model as Parquet to a new directory."""
        self.effects.write.parquet(path)

    def score(self, flights: DataFrame) -> DataFrame:
        """Return the typed flights with an added ``probability`` of arriving late."""
        all_features_null = " AND ".join(f"{feature} IS NULL" for feature in _FEATURES)
        intercept = self.effects.filter(all_features_null).first().effect
        scored_df = _add_features(flights).withColumn("log_odds", F.lit(intercept))
        for feature in _FEATURES:
            effects_df = self.effects.filter(all_not_null(feature)).select(
                feature, "effect"
            )
            scored_df = (
                scored_df.join(effects_df, feature, "left")
                .withColumn("log_odds", F.expr("log_odds + coalesce(effect, 0)"))
                .drop("effect")
            )
        return scored_df.select(
            *flights.columns, F.expr("1 / (1 + exp(-log_odds)) AS probability")
        )


def backtest_lateness(
    flights: DataFrame, first_test_year: int, model_path: str
) -> DataFrame:
    """Train on the years before ``first_test_year``, save the model, and score the later flights.

    Each scored flight includes the ground-truth label ``is_late``.
    """
    LatenessModel.train(flights.filter(F.col("year") < first_test_year)).save(
        model_path
    )
    test_df = flights.filter(
        (F.col("year") >= first_test_year) & all_not_null("arrdelay")
    )
    scored_df = LatenessModel.load(flights.sparkSession, model_path).score(test_df)
    time_cols = ["year", "month", "dayofmonth", "crsdeptime"]
    flight_cols = ["uniquecarrier", "flightnum", "origin", "dest"]
    return scored_df.selectExpr(
        *time_cols, *flight_cols, "arrdelay > 0 AS is_late", "probability"
    )


def _add_features(flights: DataFrame) -> DataFrame:
    return flights.withColumn("dep_hour", hour_of_day("crsdeptime"))


def _feature_terms() -> Column:
    """Encode a row's feature values as terms such as ``origin=ORD``, one per coefficient."""
    terms = [
        F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in _FEATURES
    ]
    return F.array_compact(F.array(*terms))


def _explode_feature_values(df: DataFrame) -> DataFrame:
    """Return one row per distinct feature value, with its ``term`` and the other features null."""
    values_df = df.groupingSets(
        [[feature] for feature in _FEATURES], *_FEATURES
    ).count()
    return values_df.select(
        *_FEATURES, F.array_join(_feature_terms(), "").alias("term")
    ).distinct()
