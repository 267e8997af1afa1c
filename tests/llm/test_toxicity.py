"""Test the string kernel against a reference, and the detector on held-out and obfuscated insults.

The insulting sentences and their deliberate misspellings are synthetic test data.
"""

import math
from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from skylag.llm.queries import toxicity_scores
from skylag.llm.svm import decision_function
from skylag.llm.toxicity import REJECT_FROM, ToxicityDetector
from skylag.llm.toxicity.kernel import (
    DECAY,
    LONGEST,
    MAX_SKIPPED,
    SHORTEST,
    NystroemFeatureMap,
)
from tests.llm.samples import EDGE_CASE_ROWS, counted, documents, prose, read_rows

INSULTS = ["nitwit", "blockhead", "dunderhead", "buffoon"]
WORDS = ["nitwit", "nitxwit", "aaaaaaa", "é", "", "東京都", "blockhead"]


def reference_kernel(left, right):
    def extract_features(word):
        padded, weights = f"^{word}$", Counter()
        for length in range(SHORTEST, LONGEST + 1):
            for indices in combinations(range(len(padded)), length):
                if (skipped := indices[-1] - indices[0] + 1 - length) <= MAX_SKIPPED:
                    weights[tuple(padded[i] for i in indices)] += DECAY**skipped
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    right_features = extract_features(right)
    return sum(
        weight * right_features.get(key, 0)
        for key, weight in extract_features(left).items()
    )


def test_kernel_matches_reference_implementation():
    expected = [
        [reference_kernel(word, landmark) for landmark in WORDS[:4]] for word in WORDS
    ]
    kernel = NystroemFeatureMap(pa.array(WORDS[:4])).kernel(pa.array(WORDS))
    assert kernel == pytest.approx(np.array(expected), abs=1e-6)
    assert 0.5 < kernel[1, 0] < 1


def test_nystroem_features_reproduce_kernel_and_svm_margins():
    words = pa.array(WORDS)
    feature_map = NystroemFeatureMap(words)
    features = feature_map.coordinates(words)
    assert features @ features.T == pytest.approx(feature_map.kernel(words), abs=1e-5)
    weights = np.arange(features.shape[1] + 1.0)
    unseen_words = pa.array(["twit", "aaab", "zzz"])
    expected = decision_function(feature_map.coordinates(unseen_words), weights)
    assert feature_map.machine(weights).margins(unseen_words) == pytest.approx(
        expected, abs=1e-4
    )


@pytest.fixture(scope="module")
def detector(spark):
    rows = [(doc_id, prose(12, doc_id), 0) for doc_id in range(400)]
    for doc_id in range(400, 500):
        rows.append(
            (doc_id, f"{prose(6, doc_id)} {INSULTS[doc_id % 4]} {prose(5, -doc_id)}", 1)
        )
    rows += [(500, None, 1), (501, "unlabelled", None), (None, "no id", 1), *rows[:5]]
    train_df = documents(spark, rows, "toxic")
    return ToxicityDetector.fit(train_df, train_df, landmarks=128)


@pytest.mark.parametrize(
    "insult",
    "NITWIT!|n i t w i t|b.u.f.f.o.o.n|block*head|blockxhead|buffooon|dun1derhxead".split(
        "|"
    ),
)
def test_detects_obfuscated_insults(detector, insult):
    clean = prose(10, seed=1000)
    scores = detector.model.scores(pa.array([clean, f"{clean} {insult} {clean}"]))
    assert scores[0] < REJECT_FROM <= scores[1]


@pytest.mark.parametrize(
    "clean", [prose(3000, seed=1001), "kalo" * 10**6], ids=["prose", "run"]
)
def test_detects_insults_at_end_of_long_text(detector, clean):
    scores = detector.model.scores(pa.array([clean, f"{clean} nitwit buffoon"]))
    assert scores[0] < REJECT_FROM <= scores[1]


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, detector, no_documents):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (20, "kalo nitwit")])
    scored = detector.score(docs_df).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) + 1 and all(
        0 < row.score < 1 for row in scored
    )
    assert len({row.score for row in scored if row.doc_id in (1, 2, 3)}) == 1
    clean_df = detector.drop_toxic(docs_df)
    assert clean_df.dtypes == docs_df.dtypes and counted(
        clean_df, "doc_id", "text"
    ) == Counter(EDGE_CASE_ROWS)
    assert detector.score(no_documents).isEmpty()


@pytest.mark.parametrize(
    "training", [[], [(1, "kind words", 0), (2, "more", 0)], [(1, None, 0)]]
)
def test_drops_nothing_without_toxic_training_examples(spark, training):
    train_df = documents(spark, training, "toxic")
    docs_df = documents(spark, [(1, "nitwit"), (2, None)])
    assert ToxicityDetector.fit(train_df, train_df).drop_toxic(docs_df).count() == 2


def test_held_out_f1_score_on_sample_corpus(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, sample_dir).collect()
    assert len(rows) == len(read_rows(sample_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.9
    )
