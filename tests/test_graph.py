"""Test graph algorithms on small graphs against known results and brute-force references."""

import itertools
import random

import pytest

from skylag.graph.betweenness import compute_betweenness
from skylag.graph.communities import detect_communities
from skylag.graph.components import connected_components
from skylag.graph.detours import find_detours
from skylag.graph.distances import find_weighted_shortest_paths
from skylag.graph.model import Graph
from skylag.graph.pagerank import pagerank, personalized_pagerank
from skylag.graph.shortest_paths import shortest_paths
from skylag.plans.lineage import checkpoint
from tests import brute_force
from tests.support import assert_rows_equal, frame, collect_tuples

# Covers parallel edges, a sink (4), an isolated vertex (5) and an edge to an unknown vertex (9).
EDGES = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (1, 9)]


def create_graph(spark, vertex_ids, edges):
    indexed_edges = [(*edge, index) for index, edge in enumerate(edges)]
    vertices_df = frame(spark, [(vertex,) for vertex in vertex_ids], "id int")
    return Graph(
        vertices_df, frame(spark, indexed_edges, "src int, dst int, number int")
    )


def create_links_df(spark, links):
    return frame(spark, links, "src int, dst int, weight bigint")


def generate_random_links(seed, num_vertices, num_links):
    rng = random.Random(seed)
    pairs = rng.sample(list(itertools.permutations(range(num_vertices), 2)), num_links)
    return [(src, dst, rng.randint(1, 9)) for src, dst in pairs]


@pytest.fixture
def small(spark):
    return create_graph(spark, [1, 2, 3, 4, 5, None], EDGES)


def test_graph_requires_key_columns(spark):
    with pytest.raises(ValueError):
        Graph(spark.range(1), spark.range(1))


def test_pagerank_matches_graphx(small):
    expected = {
        1: 1.0864288365188717,
        2: 0.9503530130022227,
        3: 1.534101244149398,
        4: 1.0864288365188717,
        5: 0.34268806981063676,
    }
    assert dict(pagerank(small).collect()) == pytest.approx(expected, abs=1e-12)


def test_pagerank_respects_reset_and_iterations(spark):
    graph = create_graph(spark, [1, 2], [(1, 2)])
    assert_rows_equal(
        pagerank(graph, reset=0.5, iterations=1), [(1, 2 / 3), (2, 4 / 3)]
    )
    assert_rows_equal(pagerank(graph, iterations=0), [(1, 1.0), (2, 1.0)])


@pytest.mark.parametrize(
    ("source", "target", "options", "expected"),
    [
        ("id = 1", "id = 4", {}, [([1, 3, 4], 1)]),
        (
            "id = 1",
            "id = 4",
            {"edge_filter": "NOT (src = 1 AND dst = 3)"},
            [([1, 2, 3, 4], 2)],
        ),
        ("id = 1", "id = 4", {"max_hops": 1}, []),
        ("id = 1", "id IN (2, 4)", {}, [([1, 2], 2)]),
        ("id = 4", "id = 1", {}, []),
        ("id = 1", "id IN (5, 9)", {}, []),
    ],
)
def test_shortest_routes(small, source, target, options, expected):
    assert (
        collect_tuples(shortest_paths(small, source, target, **options).routes())
        == expected
    )


def test_source_matching_target_returns_zero_length_path(small):
    paths_df = shortest_paths(small, "id < 3", "id IN (2, 3)").paths()
    assert paths_df.columns == ["from", "to"]
    assert collect_tuples(paths_df) == [((2,), (2,))]


@pytest.mark.parametrize(("seed", "threshold"), [(0, "10MB"), (1, "10MB"), (2, "-1")])
def test_shortest_paths_match_brute_force(spark, setting, seed, threshold):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    rng = random.Random(seed)
    edges = [
        (src, src + rng.choice([-1, 0, 1, 2, 2])) for src in range(12) for _ in range(4)
    ]
    indexed_edges = [
        (*edge, index) for index, edge in enumerate(edges) if 0 <= edge[1] < 12
    ]
    expected = brute_force.shortest_walks(indexed_edges, {0, 1}, {10, 11}, 8)
    result = shortest_paths(
        create_graph(spark, range(12), edges), "id < 2", "id > 9", max_hops=8
    )
    assert result.hops == len(expected[0]) > 4
    assert sorted(collect_tuples(result.edge_chains().drop("stops"))) == sorted(
        map(tuple, expected)
    )


def test_weighted_shortest_paths_respect_max_hops_and_skip_zero_weight_cycles(spark):
    links_df = create_links_df(
        spark, [(0, 3, 9), (0, 1, 0), (1, 0, 0), (1, 2, 0), (2, 1, 0), (2, 3, 1)]
    )
    zero_cost_paths = [(0, 0.0, [0]), (1, 0.0, [0, 1]), (2, 0.0, [0, 1, 2])]
    assert_rows_equal(
        find_weighted_shortest_paths(links_df, 0, max_hops=2),
        [*zero_cost_paths, (3, 9.0, [0, 3])],
    )
    assert_rows_equal(
        find_weighted_shortest_paths(links_df, 0),
        [*zero_cost_paths, (3, 1.0, [0, 1, 2, 3])],
    )


def test_personalized_pagerank_reaches_end_of_low_weight_chain(spark):
    chain = [(vertex, vertex + 1, 1) for vertex in range(1, 10)]
    links = [(0, 20, 10**9), (0, 1, 1), *chain, (30, 0, 1)]
    scores = dict(personalized_pagerank(create_links_df(spark, links), 0).collect())
    expected = brute_force.visit_shares(links, 0)
    assert set(scores) == set(expected) - {30}
    assert sum(abs(scores[vertex] - expected[vertex]) for vertex in scores) <= 1e-4


def test_finds_strongly_connected_components_downstream_of_lower_ids(spark):
    cycles = [(5, 6), (6, 5), (7, 8), (8, 9), (9, 7)]
    edges = [(1, 5), *cycles, (6, 7), (9, 2), (3, 3)]
    scc_by_vertex = {
        1: (1, 1),
        2: (2, 1),
        5: (5, 2),
        6: (5, 2),
        7: (7, 3),
        8: (7, 3),
        9: (7, 3),
    }
    expected = [
        (3, 3, 1, 3, 1),
        *((vertex, 1, 7, *scc_by_vertex[vertex]) for vertex in scc_by_vertex),
    ]
    assert_rows_equal(
        connected_components(create_graph(spark, [3, *scc_by_vertex], edges)), expected
    )


def test_betweenness_is_split_across_tied_shortest_paths(spark, without_broadcast):
    diamond = [(1, 2, 1), (1, 3, 1), (2, 4, 1), (3, 4, 1), (4, 5, 1)]
    expected = [(1, 0.0), (2, 1.0), (3, 1.0), (4, 3.0), (5, 0.0)]
    assert_rows_equal(compute_betweenness(create_links_df(spark, diamond)), expected)


def test_detours_match_brute_force(spark, without_broadcast):
    links = generate_random_links(0, 12, 50)
    weights = {(src, dst): weight for src, dst, weight in links}
    expected = [
        (src, dst, stop, weights[src, stop], weights[stop, dst])
        for (src, dst), stop in itertools.product(weights, range(12))
        if (src, stop) in weights and (stop, dst) in weights
    ]
    assert_rows_equal(find_detours(checkpoint(create_links_df(spark, links))), expected)


def test_communities_separate_ring_of_cliques_and_disconnected_components(spark):
    cliques = [range(start, start + 5) for start in range(0, 30, 5)]
    links = [
        (*pair, 1) for clique in cliques for pair in itertools.combinations(clique, 2)
    ]
    links += [(clique[-1], (clique[-1] + 1) % 30, 1) for clique in cliques] + [
        (31, 30, 1)
    ]
    communities_df = detect_communities(create_links_df(spark, links)).select(
        "id", "community"
    )
    assert dict(communities_df.collect()) == {
        vertex: vertex // 5 * 5 for vertex in range(32)
    }


@pytest.mark.parametrize(("vertices", "count"), [(8, 12), (80, 200)])
def test_community_modularity_is_comparable_to_greedy_baseline(spark, vertices, count):
    links = generate_random_links(1, vertices, count)
    communities = dict(
        detect_communities(create_links_df(spark, links))
        .select("id", "community")
        .collect()
    )
    assert (
        brute_force.modularity(links, communities)
        >= brute_force.greedy_modularity(links) - 0.02
    )
