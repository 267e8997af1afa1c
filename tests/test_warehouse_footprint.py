"""Tests for the per-task memory usage and shuffle volume of the warehouse flight tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skylag.operators.skew import skew_safe_left_join
from skylag.plans import sizing
from skylag.plans.lineage import checkpoint
from skylag.warehouse.corrected_flights import CorrectedFlights
from skylag.warehouse.history import FlightHistory
from tests.support import (
    assert_rows_equal,
    flight,
    logged_tasks,
    count_shuffle_records,
    collect_tuples,
    typed_flights,
    update,
    create_updates_df,
)


def generate_flights_df(spark, count, **overrides):
    """Generate ``count`` default flights in four partitions.

    ``overrides`` maps column names to SQL expressions, which may reference the row index ``id``.
    """
    template_df = typed_flights(spark, [flight()])
    template_row = template_df.first()
    columns = {name: F.lit(template_row[name]) for name in template_df.columns}
    columns |= {
        name: F.expr(sql_expr)
        for name, sql_expr in ({"flightnum": "id"} | overrides).items()
    }
    typed_columns = [
        columns[name].cast(dtype).alias(name) for name, dtype in template_df.dtypes
    ]
    return spark.range(count, numPartitions=4).select(*typed_columns)


@pytest.mark.parametrize("table_class", [CorrectedFlights, FlightHistory])
def test_create_writes_flights_without_shuffling_them(spark, tmp_path, table_class):
    flight_table = table_class(spark, str(tmp_path))
    flights_df = generate_flights_df(
        spark,
        2000,
        year="nullif(2007 + id % 2, 2007)",
        month="nullif(id % 6, 0)",
        flightnum="7",
    )
    with logged_tasks(spark, tmp_path) as tasks:
        flight_table.create(flights_df)
    assert tasks and count_shuffle_records(tasks) < 100
    columns = ["year", "month", "flightnum"]
    assert_rows_equal(
        flight_table.read().select(columns), collect_tuples(flights_df.select(columns))
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize("table_class", [CorrectedFlights, FlightHistory])
def test_empty_input_creates_empty_table(spark, tmp_path, table_class):
    flight_table = table_class(spark, str(tmp_path))
    flight_table.create(typed_flights(spark, []))
    assert flight_table.table.version == 0 and flight_table.read().isEmpty()


def test_create_writes_one_file_per_month_when_tasks_span_many_months(spark, tmp_path):
    flight_table = CorrectedFlights(spark, str(tmp_path))
    flight_table.create(
        generate_flights_df(spark, 1000, year="1990 + id % 7", month="1 + id % 12")
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == 7 * 12
    assert flight_table.table.read().count() == 1000


def test_reading_corrected_flights_shuffles_each_row_once(
    spark, tmp_path, without_broadcast
):
    flight_table = CorrectedFlights(spark, str(tmp_path))
    edge_cases = [flight(flightnum=number) for number in (None, None, 1, 2, 3)]
    flight_table.create(
        generate_flights_df(spark, 2000).union(typed_flights(spark, edge_cases))
    )
    updates = [
        update(1),
        update(2, flightnum=2, change_kind="D"),
        update(3, flightnum=None),
    ]
    flight_table.merge(
        create_updates_df(
            spark, [*updates, *updates, update(4, flightnum=-1, reported_at=None)]
        )
    )
    with logged_tasks(spark, tmp_path) as tasks:
        current_rows = collect_tuples(
            flight_table.read().select("flightnum", "update_id")
        )
    unchanged_rows = [(number, None) for number in (None, None, 0, 3, *range(3, 2000))]
    assert Counter(current_rows) == Counter([*unchanged_rows, (1, 1), (-1, 4)])
    assert count_shuffle_records(tasks) < 1.5 * 2000


@pytest.mark.parametrize("common_key", ["7", "NULL"])
def test_unique_lookup_join_spreads_hot_key_across_partitions(
    spark, without_broadcast, common_key
):
    left_df = spark.range(4000).selectExpr(
        "id", f"if(id % 2 = 0, {common_key}, id) AS key"
    )
    lookup_df = spark.range(1000).selectExpr("nullif(id, 0) AS key", "-id AS fact")
    joined_df = skew_safe_left_join(
        left_df, checkpoint(lookup_df), ["key"], "id", unique=True
    )
    assert_rows_equal(joined_df, collect_tuples(left_df.join(lookup_df, "key", "left")))
    partition_sizes = Counter(collect_tuples(joined_df.select(F.spark_partition_id())))
    assert max(partition_sizes.values()) < 1000


@pytest.mark.parametrize("row_count, fact_count", [(0, 10), (10, 0), (2000, 2000)])
def test_join_partition_count_scales_with_lookup_size(
    spark, monkeypatch, without_broadcast, row_count, fact_count
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    left_df = spark.range(row_count)
    lookup_df = spark.range(fact_count).selectExpr("id", "-id AS fact")
    joined_df = skew_safe_left_join(
        left_df, checkpoint(lookup_df), ["id"], "id", unique=True
    )
    assert_rows_equal(joined_df, collect_tuples(left_df.join(lookup_df, "id", "left")))
    assert joined_df.rdd.getNumPartitions() >= fact_count // 100


def test_history_tasks_do_not_buffer_base_flights_in_memory(
    spark, tmp_path, setting, without_broadcast
):
    def collect_task_metrics(carrier):
        table_dir = tmp_path / str(len(carrier))
        table_dir.mkdir()
        history = FlightHistory(spark, str(table_dir))
        flightnum_expr = "if(id < 4, nullif(id % 2, 0), id)"
        flights_df = generate_flights_df(
            spark, 8000, flightnum=flightnum_expr, uniquecarrier=f"'{carrier}'"
        )
        with logged_tasks(spark, table_dir) as tasks:
            history.create(flights_df)
            history.apply(
                create_updates_df(spark, [update(5, uniquecarrier=carrier)] * 2)
            )
            history.read().write.parquet(str(table_dir / "read"))
        versions_df = spark.read.parquet(str(table_dir / "read"))
        counts_df = versions_df.groupBy(
            F.isnull("flightnum"), "update_id", "replaced_by"
        ).count()
        expected_base_counts = [
            (False, None, None, 7996),
            (False, None, 5, 2),
            (True, None, None, 2),
        ]
        assert_rows_equal(counts_df, [*expected_base_counts, (False, 5, None, 1)])
        return tasks

    setting("spark.sql.shuffle.partitions", "1")
    # The long synthetic carrier code inflates the flight data to 160 MB.
    small_run = collect_task_metrics("A")
    large_run = collect_task_metrics("A" * 20_000)
    peak_memory = [
        max(task["Peak Execution Memory"] for task in tasks)
        for tasks in (small_run, large_run)
    ]
    assert peak_memory[1] < peak_memory[0] + 16 * 2**20
    assert count_shuffle_records(large_run) < 1.5 * 8000
