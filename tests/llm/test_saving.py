"""Saved and reloaded models match the fitted models. All texts and vectors are synthetic."""

import numpy as np
import pytest

from skylag.llm.language_id import LanguageIdentifier
from skylag.llm.language_model import PitmanYorModel
from skylag.llm.neighbours import PostingIndex
from skylag.llm.saving import load_model, save_model
from skylag.llm.toxicity import ToxicityDetector
from tests.llm.samples import counted, documents, prose

ROWS = [(n, prose(30, n), "fi", 0) for n in range(20)]
ROWS += [(n, f"nitwit {prose(30, n, 'brz ycz wsk')}", "pl", 1) for n in range(20, 30)]


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, ROWS, "lang", "toxic")


@pytest.fixture
def reloaded(spark, tmp_path):
    def save_and_load(model):
        save_model(spark, model, str(tmp_path))
        return load_model(spark, type(model), str(tmp_path))

    return save_and_load


def all_stored_under(directory, *tables):
    return all(
        str(directory) in file for table in tables for file in table.inputFiles()
    )


def test_toxicity_detector_round_trip(corpus, reloaded):
    fitted = ToxicityDetector.fit(corpus, corpus, landmarks=16)
    assert counted(reloaded(fitted).score(corpus), "*") == counted(
        fitted.score(corpus), "*"
    )


def test_language_identifier_round_trip(corpus, reloaded):
    predictions_df = reloaded(LanguageIdentifier.fit(corpus)).predict(corpus)
    assert counted(predictions_df, "doc_id", "lang_pred") == counted(
        corpus, "doc_id", "lang"
    )


def test_language_model_round_trip_includes_tables(corpus, reloaded, tmp_path):
    fitted = PitmanYorModel.fit(corpus, burn_in=0, samples=1)
    loaded = reloaded(fitted)
    assert all_stored_under(tmp_path, loaded.counts.pairs, loaded.seatings[0].cells)
    fitted_scores, loaded_scores = (
        dict(model.score(corpus).select("doc_id", "score").collect())
        for model in (fitted, loaded)
    )
    assert loaded_scores == pytest.approx(fitted_scores)


def test_posting_index_round_trip_includes_tables(spark, reloaded, tmp_path):
    vectors = list(enumerate(np.random.default_rng(0).normal(size=(40, 6)).tolist()))
    embeddings = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    loaded = reloaded(PostingIndex.build(embeddings))
    assert all_stored_under(tmp_path, loaded.postings, loaded.holders)
    matches_df = loaded.search(
        embeddings.selectExpr("vec_id + 100 AS vec_id", "embedding"), k=1
    )
    assert dict(matches_df.select("query_id", "vec_id").collect()) == {
        n + 100: n for n in range(40)
    }


def test_missing_model_overwrite_and_wrong_type_raise(spark, tmp_path):
    path = str(tmp_path)
    unfitted = ToxicityDetector(None)
    with pytest.raises(FileNotFoundError):
        load_model(spark, ToxicityDetector, path)
    save_model(spark, unfitted, path)
    with pytest.raises(FileExistsError):
        save_model(spark, unfitted, path)
    with pytest.raises(TypeError, match="not a PostingIndex"):
        load_model(spark, PostingIndex, path)
