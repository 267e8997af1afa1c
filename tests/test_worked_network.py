"""Tests for the network analyses on graphs small enough to verify by hand."""

import random
from itertools import combinations

import pytest

from skylag.graph.cores import compute_cohesion_metrics
from skylag.graph.model import Graph
from skylag.network import queries, structure
from skylag.network.connections import ServiceNetwork
from skylag.network.graphs import aggregate_delays_by_attribute
from skylag.network.ranks import compute_monthly_pagerank
from tests.support import (
    assert_rows_equal,
    flight,
    frame,
    create_test_tables,
    typed_flights,
    write_tables,
)


def legs(routes, **overrides):
    """Build one flight record for each whitespace-separated ``ORIGIN>DEST`` route."""
    endpoints = (route.split(">") for route in routes.split())
    return [flight(origin=origin, dest=dest, **overrides) for origin, dest in endpoints]


def test_shortest_path_is_longer_when_hub_is_excluded(spark, tmp_path):
    states = {"A": "XN", "Z": "XS", "ORD": "IL", "B": "IL", "C": "IL"}
    data_dir = write_tables(
        tmp_path,
        flights=legs("A>ORD ORD>Z A>B B>C C>Z"),
        carriers=[{"code": "AA"}],
        airports=[{"iata": code, "state": state} for code, state in states.items()],
    )
    assert_rows_equal(queries.graph_bfs(spark, data_dir), [(2, "A>ORD>Z", 1)])
    assert_rows_equal(queries.routes_around_hub(spark, data_dir), [(3, "A>B>C>Z", 1)])


def test_duplicate_airport_code_yields_one_itinerary_per_city(spark):
    network = ServiceNetwork.of(
        create_test_tables(spark, legs("A>TWO A>TWO TWO>B", flightnum=None))
    )
    services = [("A", "TWO", None, "AA"), ("TWO", "B", None, "AA")]
    assert_rows_equal(
        network.itinerary_lists("A", "B").union(
            network.itinerary_lists("A", "B", max_legs=1)
        ),
        [
            (2, [("A", None), ("TWO", city), ("B", None)], services)
            for city in ("East", "West")
        ],
    )


def test_degrees_ignore_self_loops_and_unknown_airports(spark):
    tables = create_test_tables(
        spark, legs("A>B A>B A>A A>unlisted") + legs("C>A", uniquecarrier="BB")
    )
    assert_rows_equal(
        structure.airport_degrees(tables).filter("id IN ('A', 'B', 'D')"),
        [("A", 2, 1, 1, 1, 2), ("B", 0, 2, 0, 1, 1), ("D", 0, 0, 0, 0, 0)],
    )


def test_all_pairs_hops_counts_distinct_paths_within_max_legs(spark):
    tables = create_test_tables(spark, legs("A>B A>B A>C B>D C>D D>E"))
    hops_df = structure.all_pairs_hops(tables, max_legs=2)
    assert_rows_equal(
        hops_df.filter("src = 'A'").drop("src"), [("B", 1, 1), ("C", 1, 1), ("D", 2, 2)]
    )


def test_single_carrier_path_can_be_longer_than_any_carrier_path(spark):
    records = legs("ORD>A A>B") + legs("ORD>B", uniquecarrier="BB")
    records += legs("B>C", uniquecarrier="CC")
    assert_rows_equal(
        structure.single_carrier_reach(create_test_tables(spark, records), "ORD"),
        [("AA", "A", 1, 1), ("AA", "B", 2, 1), ("BB", "B", 1, 1)],
    )


def test_closure_impact_counts_unreachable_airports_and_longer_paths(spark):
    tables = create_test_tables(spark, legs("A>ORD ORD>D ORD>E A>B B>C C>D"))
    assert_rows_equal(
        structure.closure_impact(tables, "ORD"),
        [("A", 4, 1, 1, 1), ("B", 2, 0, 0, 0), ("C", 1, 0, 0, 0)]
        + [("D", 0, 0, 0, 0), ("E", 0, 0, 0, 0)],
    )


def test_one_stop_capacity_is_flight_count_of_bottleneck_leg(spark):
    tables = create_test_tables(
        spark, legs("A>E A>B A>B A>B B>E") + legs("A>D D>E A>C C>E") * 2
    )
    alternatives_df = structure.one_stop_alternatives(tables).filter(
        "src = 'A' AND dst IN ('B', 'E')"
    )
    assert_rows_equal(
        alternatives_df, [("A", "E", 1, 3, "C", 2), ("A", "B", 3, 0, None, None)]
    )


def test_route_changes_compare_only_consecutive_years(spark):
    records = (
        legs("A>B A>B A>C", year=2005)
        + legs("B>A A>C", year=2006)
        + legs("A>D", year=2008)
    )
    assert_rows_equal(
        structure.route_changes(typed_flights(spark, records)),
        [(2006, "AA", "A", "B", "dropped", 2), (2006, "AA", "B", "A", "opened", 1)],
    )


def test_monthly_pagerank_uses_only_airports_active_in_each_month(spark):
    tables = create_test_tables(
        spark, legs("A>B") + legs("A>B B>C C>A", month=2) + legs("A>D", month=13)
    )
    # In January, A converges to 0.15 and B to 0.15 + 0.85 * 0.15; the ranks are then normalized to sum to 2.
    january = [(1, "A", 2 / 2.85), (1, "B", 3.7 / 2.85)]
    assert_rows_equal(
        compute_monthly_pagerank(tables).drop("year"),
        january + [(2, code, 1.0) for code in "ABC"],
    )


def test_edges_are_counted_once_per_lookup_row_and_vertex(spark):
    records = (
        legs("ORD>TWO unlisted>ORD", arrdelay=6)
        + legs("ORD>MDW", arrdelay=3)
        + legs("ORD>A")
    )
    assert_rows_equal(
        aggregate_delays_by_attribute(
            create_test_tables(spark, records), "city", "arrdelay > 0"
        ),
        [
            ("Chicago", "East", 2, 6.0),
            ("Chicago", "West", 2, 6.0),
            ("Chicago", "Chicago", 1, 3.0),
        ],
    )


@pytest.mark.parametrize("edge_count", [0, 70])
def test_cohesion_metrics_match_reference_k_core_decomposition(spark, edge_count):
    rng = random.Random(0)
    vertex_ids = [f"v{i}" for i in range(30)]
    edges = [tuple(rng.choices(vertex_ids[:20], k=2)) for _ in range(edge_count)]
    edges += list(zip(vertex_ids[19:], vertex_ids[20:29]))[:edge_count]
    neighbors = {
        v: {b if a == v else a for a, b in edges if v in (a, b)} - {v}
        for v in vertex_ids
    }
    remaining = set(vertex_ids)
    core_number = 0
    expected = []
    while remaining:
        vertex = min(remaining, key=lambda v: len(neighbors[v] & remaining))
        core_number = max(core_number, len(neighbors[vertex] & remaining))
        remaining.remove(vertex)
        triangle_flags = [
            b in neighbors[a] for a, b in combinations(neighbors[vertex], 2)
        ]
        clustering_coeff = sum(triangle_flags) / max(len(triangle_flags), 1)
        expected.append(
            (
                vertex,
                len(neighbors[vertex]),
                sum(triangle_flags),
                clustering_coeff,
                core_number,
            )
        )
    vertices = frame(spark, [(v,) for v in vertex_ids], "id string")
    assert_rows_equal(
        compute_cohesion_metrics(
            Graph(vertices, frame(spark, edges, "src string, dst string"))
        ),
        expected,
    )
