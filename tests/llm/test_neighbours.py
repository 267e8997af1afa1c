"""Test nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from skylag.llm.neighbours import PostingIndex, Probing
from skylag.llm.neighbours.centroids import CentroidGraph, fit_balanced_centroids, unit
from skylag.llm.queries import nearest_neighbours
from tests.llm.samples import read_rows
from tests.support import assert_rows_equal

EXHAUSTIVE_PROBING = Probing(width=10_000, ratio=math.inf)


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    conflicting_columns = "key head vector lists rank".split()
    return df.selectExpr("*", *(f"'x' AS {name}" for name in conflicting_columns))


def brute_force_neighbours(rows, query_ids, k):
    ids = np.array([row[0] for row in rows])
    vectors = unit(np.array([row[1] for row in rows]))
    for query_id in query_ids:
        scores = (vectors * vectors[ids == query_id]).sum(axis=1)
        ranked_indices = [
            idx for idx in np.lexsort((ids, -scores)) if ids[idx] != query_id
        ]
        for rank, idx in enumerate(ranked_indices[:k], 1):
            yield query_id, rank, int(ids[idx]), float(scores[idx])


@pytest.fixture(scope="module")
def points():
    return unit(np.random.default_rng(0).normal(size=(4000, 12))).astype(np.float32)


@pytest.fixture(scope="module")
def graph(points):
    return CentroidGraph.of(
        fit_balanced_centroids(points, 200, np.random.default_rng(0))
    )


def test_graph_search_finds_nearest_centroids(points, graph):
    centroid_ids, distances = graph.nearest(points, 10)
    assert (np.diff(distances) >= 0).all()
    assert (
        np.mean(centroid_ids[:, 0] == (points @ graph.centroids.T).argmax(axis=1))
        > 0.99
    )


def test_posting_lists_are_balanced_and_only_boundary_vectors_are_replicated(
    points, graph
):
    assignments = graph.assign(points, replicas=3, ratio=1.2)
    assert (
        np.bincount([list_ids[0] for list_ids in assignments]).max()
        < 2 * len(points) / 200
    )
    assert set(map(len, assignments)) == {1, 2, 3}
    assert set(map(len, graph.assign(graph.centroids, replicas=3, ratio=1.2))) == {1}


def test_tiled_search_with_duplicate_vectors_matches_brute_force(
    spark, points, without_broadcast
):
    rows = [(n, points[n if n % 3 else 0].tolist()) for n in range(600)]
    embeddings_df = embeddings(spark, rows)
    result_df = PostingIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id < 40"), 4, EXHAUSTIVE_PROBING, tile=16
    )
    assert_rows_equal(result_df, brute_force_neighbours(rows, range(40), 4))


def test_pruned_search_meets_recall_target_with_index_fitted_on_sample(spark, points):
    rows = list(enumerate(points.tolist()))
    embeddings_df = embeddings(spark, rows)
    index = PostingIndex.build(embeddings_df, sample_values=12 * 1000)
    probing = index.calibrate(k=5, recall=0.95)
    assert index.postings.count() == len(rows)
    assert (
        probing.measured_recall >= 0.95
        and probing.width < len(index.graph.centroids) / 3
    )
    actual = index.search(embeddings_df.filter("vec_id % 20 = 0"), 5, probing).collect()
    expected = {
        (row[0], row[2])
        for row in brute_force_neighbours(rows, range(0, len(rows), 20), 5)
    }
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0]),
        (2, [1e300, 0.0]),
        (4, [-3e-300, 4e-300]),
    ]
    embeddings_df = embeddings(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    result_df = PostingIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id NOT IN (2, 3, 4)"), 5
    )
    assert_rows_equal(result_df, [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, -0.6)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_returns_empty_result_without_candidates(spark, rows):
    embeddings_df = embeddings(spark, rows)
    assert (
        PostingIndex.build(embeddings_df)
        .search(embeddings(spark, [(0, [1.0, 2.0])]), 5)
        .isEmpty()
    )


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = read_rows(data_dir, "embeddings", "vec_id", "embedding")
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
    expected = {
        (query_id, neighbour_id): score
        for query_id, _, neighbour_id, score in brute_force_neighbours(
            rows, query_ids, 5
        )
    }
    result_df = nearest_neighbours(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    actual = {
        (query_id, neighbour_id): score
        for query_id, _, neighbour_id, score in result_df.collect()
    }
    assert len(actual) == len(expected) and len(actual.keys() & expected) >= 0.9 * len(
        expected
    )
    assert (
        max(abs(actual[pair] - expected[pair]) for pair in actual.keys() & expected)
        <= 1e-14
    )
