"""Test sketch-based and sample-based estimates against exact results."""

from collections import Counter

import pytest

from skylag.equivalent_sql import add_shared_ctes
from skylag.estimates import queries
from skylag.estimates.sampling import sample_per_group
from skylag.estimates.summaries import estimate_distinct_services
from tests.support import assert_rows_equal, connect_database, collect_tuples


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_estimates_are_close_to_exact_counts(spark, data_dir):
    exact = connect_database(data_dir).sql(
        """SELECT origin, count(*), count(DISTINCT (dest, uniquecarrier, flightnum)),
                  count(DISTINCT tailnum) FILTER (tailnum NOT IN ('', 'NA'))
           FROM flights WHERE origin IS NOT NULL GROUP BY origin"""
    )
    estimated = sorted(
        collect_tuples(queries.approx_distinct_services(spark, data_dir))
    )
    for estimated_row, exact_row in zip(
        estimated, sorted(exact.fetchall()), strict=True
    ):
        assert estimated_row[:2] == exact_row[:2]
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.03)


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates(spark):
    flights = spark.range(200_000).selectExpr(
        "'ORD' origin",
        "'SFO' dest",
        "'AA' uniquecarrier",
        "id flightnum",
        "string(id) tailnum",
    )
    baseline = estimate_distinct_services(flights.coalesce(1)).first()
    with_duplicates = estimate_distinct_services(
        flights.union(flights).repartition(5)
    ).first()
    assert (
        baseline[2:]
        == with_duplicates[2:]
        == pytest.approx((200_000, 200_000), rel=0.04)
    )


def test_sampled_means_are_within_sampling_error(spark, data_dir):
    statement = """SELECT uniquecarrier, count(*), avg(arrdelay), stddev_pop(arrdelay)
                   FROM typed_flights WHERE arrdelay > 0 AND uniquecarrier IS NOT NULL
                   GROUP BY ALL"""
    exact = sorted(
        connect_database(data_dir).sql(add_shared_ctes(statement)).fetchall()
    )
    estimated = sorted(queries.sampled_carrier_delay(spark, data_dir).collect())
    for row, (carrier, flight_count, mean, stddev) in zip(
        estimated, exact, strict=True
    ):
        assert row[:3] == (carrier, flight_count, min(flight_count, 1000))
        tolerance = 4 * stddev / 1000**0.5 if flight_count > 1000 else 1e-6
        assert row.estimated_delay == pytest.approx(mean, abs=tolerance)


def test_sampling_is_uniform_and_treats_duplicates_independently(spark):
    df = spark.range(20_000).selectExpr(
        "id DIV 10 AS team", "least(id % 10, 5) AS kind"
    )
    sample_counts = Counter(
        row.kind for row in sample_per_group(df, "team", 3).collect()
    )
    assert sample_counts == pytest.approx(
        {**dict.fromkeys(range(5), 600), 5: 3000}, abs=100
    )


def test_too_strict_threshold_is_relaxed_to_yield_same_sample(spark):
    df = spark.range(5000).selectExpr("id % 20 AS team", "id")
    expected = collect_tuples(sample_per_group(df, "team", 30))
    assert len(set(expected)) == 600
    assert_rows_equal(sample_per_group(df, "team", 30, margin=0), expected)
