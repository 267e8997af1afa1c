"""Test network queries that have no SQL equivalent against brute-force references."""

import itertools
from collections import Counter

import pytest

from skylag.equivalent_sql import add_shared_ctes
from skylag.network import queries
from tests import brute_force
from tests.support import connect_database


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def links(data_dir, sql="SELECT * FROM network_routes"):
    return connect_database(data_dir).sql(add_shared_ctes(sql)).fetchall()


def test_least_delay_routes_are_optimal_and_match_reported_cost(spark, data_dir):
    legs = links(
        data_dir,
        """SELECT origin, dest, avg(greatest(arrdelay, 0))
           FROM network_flights WHERE arrdelay IS NOT NULL GROUP BY ALL""",
    )
    expected = brute_force.least_costs(legs, "RNO", 10)
    del expected["RNO"]
    rows = queries.least_delay_connections(spark, data_dir).collect()
    assert {row.airport: row.expected_delay for row in rows} == pytest.approx(expected)
    delay_by_leg = {(src, dst): delay for src, dst, delay in legs}
    for row in rows:
        stops = row.route.split(">")
        assert (stops[0], stops[-1], len(set(stops))) == (
            "RNO",
            row.airport,
            len(stops),
        )
        assert sum(map(delay_by_leg.get, itertools.pairwise(stops))) == pytest.approx(
            row.expected_delay
        )


def test_personalized_pagerank_is_within_tolerance_of_exact_scores(spark, data_dir):
    routes = links(data_dir)
    expected = brute_force.visit_shares(routes, "SFO")
    scores = dict(queries.personal_airport_rank(spark, data_dir).collect())
    assert set(scores) == set(brute_force.least_costs(routes, "SFO", len(expected)))
    assert (
        sum(abs(score - expected[airport]) for airport, score in scores.items()) <= 1e-4
    )


def test_communities_have_comparable_modularity_and_use_lowest_code_as_label(
    spark, data_dir
):
    routes = links(data_dir)
    rows = queries.airport_communities(spark, data_dir).collect()
    flight_counts = Counter()
    for src, dst, count in routes:
        flight_counts.update({src: count, dst: count})
    assert {row.id: row.flights for row in rows} == flight_counts
    for row in rows:
        assert row.community == min(
            other.id for other in rows if other.community == row.community
        )
    modularity = brute_force.modularity(routes, {row.id: row.community for row in rows})
    assert modularity >= brute_force.greedy_modularity(routes) - 0.02
