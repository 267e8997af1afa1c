"""Two-stage language identification: predict the family, then the language within that family.

Each stage uses one-vs-one voting, with a linear support vector machine (SVM) for every pair of
candidates. A classifier that only has to separate two closely related languages can devote all its
weights to the features that distinguish them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.arrays import get_binary_buffers, offsets_to_row_indices, spans
from skylag.llm.corpus import select_id_and_text, sample_ids
from skylag.llm.svm import decision_function, fit_linear, sigmoid
from skylag.llm.tasks import map_texts, ship_library
from skylag.plans.lineage import checkpoint

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indic": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
}

_FEATURE_BITS = 13
_MAX_NGRAM_LENGTH = 4
_BYTES_PER_BATCH = 1 << 19
_SVM_COST = 10.0
# A text that lies on the SVM margin gets a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0
# Map non-letter ASCII bytes to spaces: digits and markup say little about a language.
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)], np.uint32
)

LanguageGroup = tuple[str, ...]
GroupPair = tuple[LanguageGroup, LanguageGroup]


@dataclass(frozen=True)
class LanguageIdentifier:
    """The trained languages grouped by family, and the weights of each pairwise classifier."""

    families: list[LanguageGroup]
    machines: Mapping[GroupPair, np.ndarray]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        *,
        examples_per_language: int = 1000,
        max_languages: int = 100,
        families: Mapping[str, str] = FAMILIES,
    ) -> LanguageIdentifier:
        """Train on ``text`` and ``lang``, using up to ``examples_per_language`` rows per language.

        Rows with no id, no language or no letters are ignored, and ids are deduplicated within each
        language. Each classifier is fitted within a single task.
        """
        labelled_df = select_id_and_text(
            documents, F.col("lang").cast("string").alias("label")
        )
        sampled_ids_df = sample_ids(labelled_df, examples_per_language, max_languages)
        examples_df = checkpoint(
            labelled_df.join(sampled_ids_df, ["doc_id", "label"])
            .groupBy("label", "position")
            .agg(F.max("text").alias("text"))
            .filter(F.col("text").rlike(r"\p{L}"))
        ).frame
        family_by_language = {
            code: name for name, codes in families.items() for code in codes.split()
        }
        languages_by_family = defaultdict(tuple)
        for (language,) in sorted(examples_df.select("label").distinct().collect()):
            languages_by_family[family_by_language.get(language, (language,))] += (
                language,
            )
        family_groups = sorted(languages_by_family.values())
        candidate_sets = [
            family_groups,
            *(_to_singleton_groups(family) for family in family_groups),
        ]
        group_pairs = [
            pair
            for candidates in candidate_sets
            for pair in combinations(candidates, 2)
        ]
        return cls(
            family_groups,
            _fit_pairwise_classifiers(examples_df, group_pairs, examples_per_language),
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and a confidence ``score`` in [0, 1], using only the text.

        Null texts and texts without letters get ``und`` with score 0, as does every text if the
        model has no languages. Tied votes are broken by confidence, then alphabetically.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        prediction_schema = "lang_pred string, score double"
        return map_texts(
            select_id_and_text(documents),
            lambda texts: broadcast_model.value.label(texts),
            prediction_schema,
        )

    def label(self, texts: pa.StringArray) -> dict[str, np.ndarray]:
        """Compute the ``lang_pred`` and ``score`` columns for an array of texts."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.families:
            for rows, features in _extract_features(texts.take(valid_indices)):
                family_ids, family_confidence = self._contest(self.families, features)
                for family_id, family in enumerate(self.families):
                    in_family = family_ids == family_id
                    language_ids, confidence = self._contest(
                        _to_singleton_groups(family), features[in_family]
                    )
                    languages[valid_indices[rows][in_family]] = np.array(
                        family, object
                    )[language_ids]
                    scores[valid_indices[rows][in_family]] = (
                        family_confidence[in_family] * confidence
                    )
        return {"lang_pred": languages, "score": scores}

    def _contest(
        self, groups: list[LanguageGroup], features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each row's most-voted group and its lowest pairwise confidence."""
        votes = np.zeros((len(groups), len(features)))
        confidence = np.ones_like(votes)
        for first, second in combinations(range(len(groups)), 2):
            margins = decision_function(
                features, self.machines[groups[first], groups[second]]
            )
            for group_id, group_margins in ((first, margins), (second, -margins)):
                votes[group_id] += group_margins > 0
                confidence[group_id] = np.minimum(
                    confidence[group_id], sigmoid(_CONFIDENCE_SLOPE * group_margins)
                )
        predictions = np.argmax(votes + confidence / 2, axis=0)
        return predictions, confidence[predictions, np.arange(len(features))]


def _to_singleton_groups(family: LanguageGroup) -> list[LanguageGroup]:
    return [(language,) for language in family]


def _fit_pairwise_classifiers(
    examples_df: DataFrame, group_pairs: list[GroupPair], examples_per_group: int
) -> dict[GroupPair, np.ndarray]:
    """Fit a class-balanced SVM per pair, splitting each group's quota evenly across its languages."""
    spark = examples_df.sparkSession
    ship_library(spark)
    assignments = [
        (pair_id, language, group is pair[0], -(-examples_per_group // len(group)))
        for pair_id, pair in enumerate(group_pairs)
        for group in pair
        for language in group
    ]

    def fit_classifier(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("label", "ascending"), ("position", "ascending")])
        features = np.empty((len(examples), 1 << _FEATURE_BITS), np.float32)
        for rows, batch_features in _extract_features(
            examples["text"].combine_chunks()
        ):
            features[rows] = batch_features
        is_positive = examples["first"].to_numpy()
        costs = (
            _SVM_COST
            / 2
            / np.where(is_positive, is_positive.mean(), 1 - is_positive.mean())
        )
        weights = fit_linear(features, is_positive, costs).astype(np.float32)
        return pa.table({"duel": examples["duel"][:1], "machine": [weights.tobytes()]})

    assignments_df = spark.createDataFrame(
        assignments, "duel int, label string, first boolean, quota int"
    )
    classifiers_df = (
        examples_df.join(F.broadcast(assignments_df), "label")
        .filter("position <= quota")
        .repartition(spark.sparkContext.defaultParallelism, "duel")
        .groupBy("duel")
        .applyInArrow(fit_classifier, "duel int, machine binary")
    )
    return {
        group_pairs[row.duel]: np.frombuffer(row.machine, np.float32)
        for row in classifiers_df.collect()
    }


def _extract_features(texts: pa.StringArray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each batch's row slice and the square roots of its hashed byte n-gram frequencies."""
    # One text's trailing padding is also the next one's leading padding, so no n-gram spans both.
    padded = pc.binary_join_element_wise(
        pc.utf8_lower(texts), "", " " * (_MAX_NGRAM_LENGTH - 1)
    )
    num_features = 1 << _FEATURE_BITS
    for start, end in spans(
        pc.binary_length(padded).to_numpy() + num_features, _BYTES_PER_BATCH
    ):
        data, offsets = get_binary_buffers(padded[start:end])
        counts = np.zeros((end - start) * num_features, np.int64)
        for chunk_start in range(0, len(data), _BYTES_PER_BATCH):
            row_offsets = (
                offsets_to_row_indices(
                    offsets.clip(chunk_start, chunk_start + _BYTES_PER_BATCH)
                ).astype(np.int64)
                * num_features
            )
            for feature_indices in _hash_ngrams(
                data, chunk_start, chunk_start + len(row_offsets)
            ):
                counts += np.bincount(
                    row_offsets + feature_indices, minlength=len(counts)
                )
        count_matrix = counts.reshape(-1, num_features).astype(np.float32)
        yield slice(start, end), np.sqrt(
            count_matrix / count_matrix.sum(axis=1, keepdims=True)
        )


def _hash_ngrams(data: np.ndarray, start: int, end: int) -> Iterator[np.ndarray]:
    """For each n, yield the feature index of the n-gram ending at each byte of ``data[start:end]``."""
    prefix = data.take(range(start - _MAX_NGRAM_LENGTH + 1, start), mode="wrap")
    normalized = _BYTE_NORMALIZATION_TABLE[np.concatenate([prefix, data[start:end]])]
    ngrams = np.zeros(end - start, np.uint32)
    for offset in reversed(range(_MAX_NGRAM_LENGTH)):
        ngrams = ngrams << 8 | normalized[offset : offset + len(ngrams)]
        yield ngrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
