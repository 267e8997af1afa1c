"""Test exact deduplication against reference SQL and hand-computed duplicate groups."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skylag.llm import exact_dedup
from skylag.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from skylag.llm.queries import exact_duplicates
from tests.llm.samples import EDGE_CASE_ROWS, counted, documents
from tests.support import assert_matches_sql

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_sample_corpus_matches_sql(spark, sample_dir):
    assert_matches_sql(spark, exact_duplicates, sample_dir)


@pytest.mark.parametrize("digits_per_round", [1, 3])
def test_keeps_longest_text_then_lowest_id_across_merge_rounds(spark, digits_per_round):
    rows = [(doc_id, "one copy") for doc_id in range(100)]
    rows += [(201, "o n e copy"), (200, "one\t\r\ncopy"), (None, "  one copy")]
    rows.append((300, "one\xa0copy"))
    decisions_df = find_exact_duplicates(
        documents(spark, rows, partitions=13), digits_per_round=digits_per_round
    )
    expected = [(doc_id, 200, 103, doc_id == 200) for doc_id, _ in rows[:-1]]
    assert counted(decisions_df, *DECISION_COLUMNS) == Counter(
        [*expected, (300, 300, 1, True)]
    )


def test_handles_edge_case_rows(odd_documents, no_documents, without_broadcast):
    blank_rows = [
        (1, 3, 4, False),
        (2, 3, 4, False),
        (3, 3, 4, True),
        (None, 3, 4, False),
    ]
    unique_rows = [
        (doc_id, doc_id, 1, True) for doc_id in (4, None, -5, 2**62, 7, 8, 9)
    ]
    expected = Counter([*blank_rows, (4, 4, 2, True), (4, 4, 2, False), *unique_rows])
    assert counted(find_exact_duplicates(odd_documents), *DECISION_COLUMNS) == expected
    deduplicated_df = drop_exact_duplicates(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    assert counted(deduplicated_df, "doc_id", "text") == Counter(
        {row for row in EDGE_CASE_ROWS if row[1]}
    )
    assert drop_exact_duplicates(no_documents).isEmpty()


def test_digest_collision_does_not_merge_distinct_texts(spark):
    docs_df = documents(spark, [(1, "ab"), (2, "ba"), (3, "a b"), (4, "abc")])
    decisions_df = find_exact_duplicates(docs_df, digest=lambda text: F.lit(b"same"))
    assert dict(decisions_df.select("doc_id", "keep_id").collect()) == {
        1: 3,
        2: 2,
        3: 3,
        4: 4,
    }


def test_collision_on_all_key_columns_raises(spark, monkeypatch):
    colliding_columns = [
        F.lit(b"0").alias(name) for name in ("digest", "byte_count", "checksum")
    ]
    monkeypatch.setattr(exact_dedup, "_identity", lambda digest: colliding_columns)
    with pytest.raises(RuntimeError, match="different texts"):
        find_exact_duplicates(documents(spark, [(1, "ab"), (2, "ba")]))


def test_plan_uses_sort_aggregates_without_python_udfs_or_single_partition(
    spark, capsys
):
    docs_df = documents(
        spark, [(doc_id, "copy") for doc_id in range(400)], partitions=16
    )
    find_exact_duplicates(docs_df, compare_texts=False).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortAggregate") >= 2 * 3
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "SinglePartition")
    )
