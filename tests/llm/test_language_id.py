"""Test language identification on held-out texts, including similar synthetic languages."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from skylag.llm.language_id import LanguageIdentifier
from skylag.llm.queries import predicted_languages
from skylag.llm.svm import decision_function, fit_linear
from tests.llm.samples import EDGE_CASE_ROWS, counted, documents, prose, read_rows

# Synthetic syllables keyed by language code. Related languages differ in only two of eight.
SYLLABLES = {
    "da": "sk ov en het ting bor ød af",
    "sv": "sk ov en het ting bor öd av",
    "es": "ca ra do mi es ta ción ll",
    "pt": "ca ra do mi es ta ção lh",
    "xx": "ки ту ра мо не ша во ди",
}


def make_labelled_rows(first_id, rows_per_language):
    languages = enumerate(list(SYLLABLES) * rows_per_language, first_id)
    return [
        (doc_id, prose(30, doc_id, SYLLABLES[lang]), lang) for doc_id, lang in languages
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [
        (900, None, "da"),
        (901, "123", "zz"),
        (902, "word", None),
        (None, "no id", "yy"),
    ]
    train_df = documents(spark, make_labelled_rows(0, 60) * 2 + invalid_rows, "lang")
    return LanguageIdentifier.fit(train_df, examples_per_language=40)


def test_trains_pairwise_classifiers_only_for_families_and_related_languages(
    identifier,
):
    assert identifier.families == [("da", "sv"), ("es", "pt"), ("xx",)]
    assert len(identifier.machines) == 3 + 2
    assert (("es",), ("pt",)) in identifier.machines


def test_distinguishes_related_languages_and_ignores_input_labels(spark, identifier):
    rows = make_labelled_rows(1000, 20)
    mislabelled_df = documents(
        spark, [(doc_id, text, "xx") for doc_id, text, _ in rows], "lang"
    )
    predictions = identifier.predict(mislabelled_df).collect()
    assert {row[:2] for row in predictions} == {
        (doc_id, lang) for doc_id, _, lang in rows
    }
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_prediction_uses_full_text_and_is_independent_of_batch(identifier):
    mixed_text = prose(2000, 1, SYLLABLES["da"]) + prose(100_000, 2, SYLLABLES["pt"])
    batch_result = identifier.label(pa.array(["ödav", mixed_text, "ção"]))
    assert batch_result["lang_pred"].tolist() == ["sv", "pt", "pt"]
    assert batch_result["score"][2] == pytest.approx(
        identifier.label(pa.array(["ção"]))["score"][0]
    )


def test_handles_edge_case_rows(spark, identifier, odd_documents, no_documents):
    predictions = identifier.predict(odd_documents).collect()
    expected = Counter(
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        Counter((row.doc_id, row.lang_pred in SYLLABLES) for row in predictions)
        == expected
    )
    assert all((row.lang_pred == "und") == (row.score == 0) for row in predictions)
    assert identifier.predict(no_documents).isEmpty()
    single_doc_df = documents(spark, [(1, "hej", "da")], "lang")
    for train_df, expected_row in (
        (no_documents, (1, "und", 0)),
        (single_doc_df, (1, "da", 1)),
    ):
        assert counted(
            LanguageIdentifier.fit(train_df).predict(single_doc_df), "*"
        ) == {expected_row: 1}


def test_rejects_high_cardinality_label_column(spark):
    train_df = documents(
        spark, [(doc_id, "text", str(doc_id)) for doc_id in range(9)], "lang"
    )
    with pytest.raises(ValueError, match="more than 8"):
        LanguageIdentifier.fit(train_df, max_languages=8)


def test_linear_svm_maximizes_margin():
    points = np.array([[-1.0, 0], [1, 0], [-4, 3], [5, 1]])
    model = fit_linear(points, points[:, 0] > 0, np.full(4, 1e4))
    assert decision_function(points, model) == pytest.approx(points[:, 0], abs=0.02)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    true_labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = predicted_languages(spark, sample_dir).collect()
    held_out_by_id = {
        doc_id: crc32(str(doc_id).encode()) % 3 == 1 for doc_id in true_labels
    }
    assert (
        len(rows) == len(true_labels)
        and dict(row[:2] for row in rows) == held_out_by_id
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
