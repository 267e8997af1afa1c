"""Train a toxicity model on a sample drawn with Spark and apply it to all documents."""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.llm.corpus import select_id_and_text, sample_ids, sanitized_text
from skylag.llm.tasks import ship_library, make_text_udf
from skylag.llm.toxicity.model import ToxicityModel
from skylag.llm.toxicity.training import fit_model

REJECT_FROM = 0.3


@dataclass(frozen=True)
class ToxicityDetector:
    """Scores texts from 0 to 1. With no labelled rows, ``model`` is None and every score is 0."""

    model: ToxicityModel | None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        texts_per_class: int = 3000,
        bytes_per_class: int = 6 << 20,
        landmarks: int = 768,
        seed: int = 0,
    ) -> ToxicityDetector:
        """Train on the sentences or longer texts whose ``toxic`` value in ``labels`` is 0 or 1.

        Whole texts are sampled at random until a class reaches ``texts_per_class`` or
        ``bytes_per_class``. Labels are deduplicated by id, and an id is toxic if any of its labels
        is. Null ids, null labels and labels with no matching document are ignored. If only one
        class remains, all texts get the same score, biased towards that class.
        """
        ship_library(documents.sparkSession)
        texts_df = select_id_and_text(documents)
        doc_labels_df = (
            labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
            .filter("label IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.max("label").alias("label"))
            .join(texts_df.select("doc_id").distinct(), "doc_id")
        )
        n_bytes = F.octet_length("text")
        bytes_before = (
            F.sum(n_bytes).over(Window.partitionBy("label").orderBy("position"))
            - n_bytes
        )
        sample_df = (
            texts_df.join(
                sample_ids(doc_labels_df, texts_per_class, max_labels=2), "doc_id"
            )
            .groupBy("label", "position", "population")
            .agg(F.max("text").alias("text"))
            .withColumn("bytes_before", bytes_before)
            .filter(F.col("bytes_before") < bytes_per_class)
        )

        def fit_sample(table: pa.Table) -> pa.Table:
            table = table.sort_by([("label", "ascending"), ("position", "ascending")])
            label = table["label"].to_numpy()
            weights = table["population"].to_numpy() / np.bincount(label)[label]
            model = fit_model(
                table["text"].combine_chunks(), label == 1, weights, landmarks, seed
            )
            return pa.table({"model": [pickle.dumps(model)]})

        rows = (
            sample_df.groupBy(F.lit("sample"))
            .applyInArrow(fit_sample, "model binary")
            .collect()
        )
        return cls(pickle.loads(rows[0].model) if rows else None)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` per row. Null or empty texts score as fully clean."""
        return documents.select(
            "doc_id", self._score(documents.sparkSession).alias("score")
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = REJECT_FROM
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return documents.filter(self._score(documents.sparkSession) < threshold)

    def _score(self, spark: SparkSession) -> Column:
        if self.model is None:
            return F.lit(0.0)
        model_bc = spark.sparkContext.broadcast(self.model)
        score_udf = make_text_udf(
            spark, lambda texts: model_bc.value.scores(texts), "double"
        )
        return score_udf(sanitized_text())
