"""Test how partition sizes and shuffle volume scale with the number of flights."""

import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skylag.plans import sizing
from skylag.quality import audits
from skylag.schema import RAW_FLIGHTS, to_ddl
from skylag.timetable.delay_chains import find_delay_chains
from skylag.timetable.hubs import (
    _aggregate_movements,
    connection_counts,
    missed_connections,
)
from skylag.warehouse.yearly_table import YearlyFlightTable
from tests.support import (
    build_arrow_table,
    assert_rows_equal,
    flight,
    create_raw_flights_df,
    collect_tuples,
    typed_flights,
)


def measured(df, metric):
    """Return the metric from each executed plan node that reports it. Collect ``df`` first."""
    values = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.metrics().contains(metric):
            values.append(node.metrics().apply(metric).value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return values


def generate_random_flights(num_legs, delays=range(-20, 200)):
    rng = random.Random(num_legs)
    return [
        flight(
            dayofmonth=rng.randint(1, 5),
            crsdeptime=rng.randrange(24) * 100 + rng.randrange(60),
            arrdelay=rng.choice(delays),
            depdelay=rng.choice(delays),
            **dict(zip(("origin", "dest"), rng.sample("ABCD", 2))),
        )
        for _ in range(num_legs)
    ]


def test_missed_connections_produces_at_most_three_rows_per_flight(spark):
    result = missed_connections(typed_flights(spark, generate_random_flights(1000)))
    assert len(result.collect()) == 4
    assert max(measured(result, "numOutputRows")) <= 3 * 1000


@pytest.mark.parametrize("analysis", [connection_counts, missed_connections])
def test_hub_analysis_shuffles_once_regardless_of_partition_count(
    spark, monkeypatch, analysis
):
    flights = typed_flights(spark, generate_random_flights(1000))
    expected = collect_tuples(analysis(flights))
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 25)
    result = analysis(flights)
    assert_rows_equal(result, expected)
    assert max(measured(result, "numPartitions")) >= 40
    assert sum(measured(result, "shuffleRecordsWritten")) < 2.5 * 1000


@pytest.mark.parametrize("analysis", [connection_counts, missed_connections])
def test_most_legs_use_one_shuffle_record_for_both_airports(spark, analysis):
    result = analysis(typed_flights(spark, generate_random_flights(1000)))
    assert len(result.collect()) == 4
    assert sum(measured(result, "shuffleRecordsWritten")) < 1.5 * 1000


@pytest.mark.parametrize("rows_per_task", [4, sizing.ROWS_PER_TASK])
def test_edge_case_connections_are_independent_of_partitioning(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", rows_per_task)
    outbound = flight(dayofmonth=3, crsdeptime=30, origin="SFO", dest="RNO")
    legs = [flight(crsdeptime=2300, crselapsedtime=1440, arrdelay=60)] * 2
    legs += [
        flight(dayofmonth=2, crsdeptime=2200, origin="SFO", arrdelay=None),
        outbound,
    ]
    legs += [
        outbound | {name: None}
        for name in ("uniquecarrier", "dest", "month", "depdelay")
    ]
    assert_rows_equal(
        missed_connections(typed_flights(spark, legs)), [("SFO", "AA", 6, 2, 2, 1.0)]
    )


def test_skewed_carrier_day_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    legs = [flight(origin=f"A{i}", dest=f"B{i}") for i in range(1000)]
    movements = _aggregate_movements(typed_flights(spark, legs), 45, 240)
    assert (
        max(Counter(collect_tuples(movements.select(F.spark_partition_id()))).values())
        < 300
    )


@pytest.mark.parametrize("min_wait, max_wait", [(0, 1440), (1400, 1440)])
def test_missed_connections_handles_extreme_waits_and_delays(spark, min_wait, max_wait):
    def get_departure_minute(leg):
        hours, minutes = divmod(leg["crsdeptime"], 100)
        return leg["dayofmonth"] * 1440 + hours * 60 + minutes

    legs = generate_random_flights(150, [None, -(2**31), 2**31 - 1, 0, 30, 700]) * 2
    counts = Counter()
    for inbound in legs:
        for outbound in legs:
            layover, hub = (
                get_departure_minute(outbound) - get_departure_minute(inbound) - 60,
                inbound["dest"],
            )
            is_onward = (
                hub == outbound["origin"] and outbound["dest"] != inbound["origin"]
            )
            if is_onward and min_wait <= layover <= max_wait:
                counts[hub, "all"] += 1
                if None not in (inbound["arrdelay"], outbound["depdelay"]):
                    counts[hub, "measured"] += 1
                    counts[hub, "missed"] += (
                        layover + outbound["depdelay"] - inbound["arrdelay"] < min_wait
                    )
    result = missed_connections(typed_flights(spark, legs), min_wait, max_wait)
    assert_rows_equal(
        result.drop("uniquecarrier", "missed_share"),
        [
            (hub, *(counts[hub, metric] for metric in ("all", "measured", "missed")))
            for hub in "ABCD"
        ],
    )


@pytest.mark.parametrize("legs", [0, 1])
def test_no_connections_without_both_arrivals_and_departures(spark, legs):
    assert_rows_equal(missed_connections(typed_flights(spark, [flight()] * legs)), [])


@pytest.mark.parametrize("aircraft", [200, 2000])
def test_delay_chains_per_partition_stay_bounded_as_fleet_grows(
    spark, monkeypatch, aircraft
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    daily_legs = [
        flight(arrdelay=9),
        flight(crsdeptime=1200, origin="SFO", dest="RNO", depdelay=7),
    ]
    records = [
        leg | {"tailnum": f"N{i}"} for i in range(aircraft) for leg in daily_legs
    ]
    chains_df = find_delay_chains(typed_flights(spark, records))
    chains = chains_df.withColumn("task", F.spark_partition_id()).collect()
    assert [(chain.legs, chain.knock_on_minutes) for chain in chains] == [
        (2, 7)
    ] * aircraft
    assert max(Counter(chain.task for chain in chains).values()) <= 100


def test_deduplication_does_not_shuffle_unique_records(spark):
    records = [flight(flightnum=flightnum) for flightnum in [*range(1000), 7, 7, 8]]
    flights = create_raw_flights_df(spark, records)
    result = audits.deduplicate_with_counts(flights)
    assert_rows_equal(result, collect_tuples(flights.groupBy(*flights.columns).count()))
    assert sum(measured(result, "shuffleRecordsWritten")) <= 5


@pytest.mark.parametrize("numbers", [0, 300])
def test_hash_and_bitmap_collisions_do_not_merge_distinct_records(
    spark, monkeypatch, numbers
):
    monkeypatch.setattr(audits, "_BITMAP_WORDS", 1)
    # Hashing skips nulls, so the same string in either of two adjacent columns causes a collision.
    records = [{name: i} for i in range(numbers) for name in ("taxiin", "taxiout")][:40]
    records += [flight(flightnum=i % 290) for i in range(numbers)] + [{}] * numbers
    flights = create_raw_flights_df(spark, records)
    expected = collect_tuples(flights.groupBy(*flights.columns).count())
    assert_rows_equal(audits.deduplicate_with_counts(flights), expected)


def test_deduplication_supports_maps_and_collated_strings(spark):
    df = spark.range(3).selectExpr(
        "map('k', id DIV 2) AS tags",
        "collate(if(id = 0, 'a', 'A'), 'UTF8_LCASE') AS code",
    )
    assert_rows_equal(audits.deduplicate_with_counts(df).select("copies"), [(2,), (1,)])


def test_year_partitions_are_written_without_buffering_all_input(spark, tmp_path):
    table_dir = tmp_path / "by-year"
    mixed_years = build_arrow_table(
        [flight(year=year) for year in (2008, None, 2007)] * 1000, RAW_FLIGHTS
    )

    def yield_batches_and_await_write(_):
        def count_files():
            return len(list(table_dir.rglob("*.parquet")))

        initial_file_count = count_files()
        deadline = time.monotonic() + 20
        yield from mixed_years.to_batches() * 5
        while count_files() == initial_file_count:
            if time.monotonic() > deadline:
                raise TimeoutError("the task holds its rows back")
            time.sleep(0.05)

    flights = spark.range(1, numPartitions=1).mapInArrow(
        yield_batches_and_await_write, to_ddl(RAW_FLIGHTS)
    )
    table = YearlyFlightTable(spark, str(table_dir))
    table.create(flights)
    table.reload_year(flights, 2008)
    assert_rows_equal(
        table.read().groupBy("year").count(), [(None, 5000), (2007, 5000), (2008, 5000)]
    )


def test_task_can_write_more_year_partitions_than_max_concurrent_writers(
    spark, tmp_path
):
    years = [None, *range(1940, 2010)]
    table = YearlyFlightTable(spark, str(tmp_path / "by-year"))
    table.create(
        create_raw_flights_df(
            spark, [flight(year=year) for year in years] * 2
        ).coalesce(1)
    )
    assert_rows_equal(
        table.read().groupBy("year").count(), [(year, 2) for year in years]
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
