"""Test the pipeline on a synthetic corpus with a targeted case for each stage."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from skylag.llm.corpus import load_table
from skylag.plans.lineage import materialize
from tests.llm.samples import CLASHING_NAMES, EDGE_CASE_ROWS, counted, prose

CLEAN_ROWS = [(100 + i, prose(150, i)) for i in range(60)]
TOXIC_ROWS = [(200 + i, f"nitwit {prose(40, -1 - i)} buffoon") for i in range(20)]
DUPLICATE_ROW = (300, CLEAN_ROWS[0][1].replace(" ", "", 5))
NEAR_DUPLICATE_ROW = (301, CLEAN_ROWS[1][1] + " lokalo mineru")
PRIVATE = (302, "kalo someone@example.com mine")
REDACTED = (302, "kalo [EMAIL] mine")


def write_corpus(output_dir, rows):
    def to_arrow_array(values, dtype):
        return pa.array(list(values), dtype)

    ids = to_arrow_array((r[0] for r in rows), pa.int64())
    texts = to_arrow_array((r[1] for r in rows), pa.string())
    char_counts = to_arrow_array((len(text or "") for _, text in rows), pa.int64())
    documents = {"doc_id": ids, "text": texts, "n_chars": char_counts}
    documents |= dict.fromkeys(CLASHING_NAMES, ids)
    labels = {
        "doc_id": ids,
        "toxic": to_arrow_array((int(row in TOXIC_ROWS) for row in rows), pa.int32()),
    }
    pq.write_table(pa.table(documents), output_dir / "documents.parquet")
    pq.write_table(pa.table(labels), output_dir / "labels.parquet")
    return str(output_dir)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path, word_tokenizer):
    retained_rows = [*{row for row in EDGE_CASE_ROWS if row[1]}, *CLEAN_ROWS]
    expected = {
        "toxicity": [
            *EDGE_CASE_ROWS,
            *CLEAN_ROWS,
            DUPLICATE_ROW,
            NEAR_DUPLICATE_ROW,
            PRIVATE,
        ],
        "exact_dedup": [*retained_rows, NEAR_DUPLICATE_ROW, PRIVATE],
        "near_dedup": [*retained_rows, PRIVATE],
        "pii": [*retained_rows, REDACTED],
    }
    data_dir = write_corpus(tmp_path, expected["toxicity"] + TOXIC_ROWS)
    docs_df = source_df = load_table(spark, data_dir, "documents")
    assert [name for name, _ in corpus_pipeline.STAGES] == [*expected, "packing"]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == source_df.dtypes
        assert counted(docs_df, "doc_id", "text") == Counter(expected[name]), name
    assert docs_df.filter("n_chars != length(text)").isEmpty()
    tokenizer = Tokenizer.from_file(word_tokenizer)
    packed_token_counts = Counter()
    for piece in corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect():
        packed_token_counts.update(
            (piece.doc_id, token_id)
            for token_id in np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    assert packed_token_counts == Counter(
        (doc_id, token_id)
        for doc_id, text in expected["pii"]
        for token_id in [*tokenizer.encode(text).ids, 2]
    )


@pytest.mark.parametrize(
    "rows, kept",
    [
        ([], []),
        ([*CLEAN_ROWS, *TOXIC_ROWS, DUPLICATE_ROW, NEAR_DUPLICATE_ROW], CLEAN_ROWS),
    ],
)
def test_end_to_end_run_packs_only_retained_documents(spark, tmp_path, rows, kept):
    pieces_df = corpus_pipeline.run(spark, write_corpus(tmp_path, rows))
    assert {piece.doc_id for piece in pieces_df.collect()} == {
        doc_id for doc_id, _ in kept
    }
