"""Test the corpus helpers shared by several operators."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skylag.llm.corpus import compacted, filter_by_row_keys, row_key, join_texts
from skylag.plans.lineage import checkpoint, materialize
from tests.llm.samples import counted, documents

ROWS = [(1, "again")] * 300 + [
    (1, "other"),
    (None, "nameless"),
    (None, None),
    (2, "unwanted"),
]


@pytest.fixture
def joined(spark):
    texts_df = documents(spark, ROWS).select(row_key().alias("row_key"), "text")
    keys_df = texts_df.filter("NOT text <=> 'unwanted'").select("row_key").distinct()
    return lambda: join_texts(checkpoint(keys_df), texts_df)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_join_texts_returns_one_row_per_key(joined, setting, threshold):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert counted(joined(), "row_key.doc_id", "text") == Counter(set(ROWS[:-1]))


def test_rows_are_deduplicated_before_shuffle_join(joined, without_broadcast, capsys):
    joined().explain()
    above_join, _, below_join = capsys.readouterr().out.partition("Join")
    assert "Aggregate" not in above_join and "partial_first(text" in below_join


def test_join_with_materialized_keys_shuffles_each_side_once(
    spark, without_broadcast, capsys
):
    docs_df = documents(spark, ROWS)
    texts_df = docs_df.select(row_key().alias("row_key"), "text")
    keys_df = materialize(texts_df.select("row_key").distinct(), "keys")
    for result_df in (
        join_texts(checkpoint(keys_df), texts_df),
        filter_by_row_keys(docs_df, keys_df),
    ):
        result_df.explain()
        # One shuffle for the texts and one for the keys.
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize(
    "rows, tasks", [(0, 1), (100, 1), (150_000, 3), (1_000_000, 8)]
)
def test_compacted_partition_count_scales_with_table_size(spark, rows, tasks):
    result = compacted(
        spark.range(rows, numPartitions=8), odd=F.expr("count_if(id % 2 = 1)")
    )
    assert result.frame.rdd.getNumPartitions() == tasks
    assert (
        result.frame.distinct().count()
        == result.row_count
        == 2 * result.metrics["odd"]
        == rows
    )
