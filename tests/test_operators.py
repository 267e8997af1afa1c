"""Test the cast, filter, lookup, join, aggregation and ranking operators."""

import pytest
from pyspark.sql import functions as F

from skylag.operators.aggregates import aggregate_mean
from skylag.operators.casts import (
    cast_columns,
    fill_missing,
    infer_number_types,
    normalize_flights,
)
from skylag.operators.filters import filter_by_airports, filter_delayed
from skylag.operators.joins import null_safe_join
from skylag.operators.lookups import carrier_name_lookup
from skylag.operators.ranking import descending_ranks, sort_with_salt, top_k
from skylag.operators.skew import find_skewed_keys, join_group_aggregates, salted_join
from skylag.plans.lineage import checkpoint
from tests.support import (
    assert_rows_equal,
    flight,
    frame,
    collect_tuples,
    typed_flights,
)


def test_casts_preserve_column_names_and_order(spark):
    raw_df = frame(
        spark, [("x", "3", "NA")], "swap string, Month string, ArrDelay string"
    )
    typed_df = normalize_flights(raw_df)
    assert typed_df.dtypes == [
        ("swap", "string"),
        ("Month", "int"),
        ("ArrDelay", "int"),
    ]
    assert collect_tuples(normalize_flights(typed_df)) == [("x", 3, None)]


def test_narrowing_numeric_casts_do_not_raise(spark):
    df = frame(spark, [(2**40, 1.9)], "large bigint, part double")
    assert collect_tuples(cast_columns(df, {"large": "int", "part": "int"})) == [
        (None, 1)
    ]
    with pytest.raises(ValueError, match="absent"):
        cast_columns(df, {"absent": "int"})


def test_type_inference_uses_all_rows(spark):
    rows = [("1", "1", "1", "1", None), ("-2", "5000000000", "2.5", "NA", None)]
    raw_df = frame(spark, rows, "a string, b string, c string, d string, e string")
    inferred_types = infer_number_types(raw_df, raw_df.columns)
    assert inferred_types == {
        "a": "int",
        "b": "bigint",
        "c": "double",
        "d": "string",
        "e": "string",
    }


def test_fill_missing_accepts_column_subset(spark):
    raw_df = frame(
        spark, [("NA", None, None)], "arrdelay string, depdelay string, tailnum string"
    )
    assert collect_tuples(fill_missing(raw_df, -1, ["arrdelay"])) == [(-1, None, None)]


def test_filters_respect_threshold_and_role(spark):
    flights_df = typed_flights(
        spark, [flight(arrdelay=delay) for delay in (15, 16, "NA")]
    )
    assert filter_delayed(flights_df, "arrdelay", 15).count() == 1
    assert filter_by_airports(flights_df, "ORD").count() == 0
    assert filter_by_airports(flights_df, {"ORD", "JFK"}, role="origin").count() == 3


def test_mean_is_weighted_by_duplicate_lookup_rows(spark):
    flights_df = typed_flights(
        spark, [flight(arrdelay=10), flight(uniquecarrier="BB", arrdelay=50)]
    )
    carriers = [("AA", "One")] * 3 + [("BB", "One")]
    lookups = [
        carrier_name_lookup(frame(spark, carriers, "code string, description string"))
    ]
    means_df = aggregate_mean(
        flights_df, ["airline_name"], "arrdelay", "mean", through=lookups, count_as="n"
    )
    assert collect_tuples(means_df) == [("One", 4, 20.0)]


def test_null_safe_join_matches_null_keys(spark, without_broadcast):
    left_df = frame(spark, [(None, 1), (1, None), (None, None)], "a int, b int")
    right_df = frame(spark, [(None, 1, "hit")], "a int, b int, note string")
    expected = [(None, 1, "hit"), (1, None, None), (None, None, None)]
    assert_rows_equal(null_safe_join(left_df, right_df, ["a", "b"], "left"), expected)


def test_top_k_overall_and_per_group(spark):
    df = frame(spark, [("a", 1), ("a", 3), ("b", 2)], "team string, score int")
    assert collect_tuples(top_k(df, [F.desc("score")], 2)) == [(1, "a", 3), (2, "b", 2)]
    assert_rows_equal(
        top_k(df, [F.desc("score")], 1, within=["team"]), [("a", 1, 3), ("b", 1, 2)]
    )


def test_ranks_accumulate_across_value_buckets(spark):
    counts = {2**31 - 1: 2, 65_536: 1, 65_535: 4, 1: 3, -1: 1, -(2**31): 1}
    ranks_df = descending_ranks(
        frame(spark, counts.items(), "value int, n bigint"), "value", "n", "r"
    )
    counts_above = {
        value: sum(n for other, n in counts.items() if other > value)
        for value in counts
    }
    assert_rows_equal(ranks_df, [(value, counts_above[value] + 1) for value in counts])


def test_salted_sort_distributes_duplicate_rows_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys_df = spark.range(8000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 4000, id) AS key"
    )
    rows = collect_tuples(
        sort_with_salt(keys_df, "key").withColumn("task", F.spark_partition_id())
    )
    assert rows == sorted(rows) and len(rows) == 8000
    assert len({partition_id for key, partition_id in rows if key == 4000}) >= 3


def test_only_keys_above_limit_are_flagged_as_skewed(spark):
    keys_df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id DIV 50) AS key")
    assert collect_tuples(find_skewed_keys(keys_df, ["key"], limit=50_000).frame) == [
        (-1,)
    ]


def join_by_size(rows, sizes):
    return join_group_aggregates(
        rows, checkpoint(sizes), ["key"], size=F.col("count"), spread_by="id"
    )


def join_by_salt(rows, sizes):
    return salted_join(rows, sizes, ["key"], spread_by="id")


@pytest.mark.parametrize("join", [join_by_size, join_by_salt])
def test_join_distributes_skewed_key_across_partitions(spark, setting, join):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(8000).selectExpr(
        "id", "if(id < 4000, 0, nullif(id % 500, 0)) AS key"
    )
    key_counts_df = skewed_df.groupBy("key").count().filter("key != 7")
    joined_df = join(skewed_df, key_counts_df)
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(key_counts_df, "key").collect()
    )
    partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 2500
    assert join(skewed_df, key_counts_df.filter("key < 0")).isEmpty()
