"""Vector validation and exact cosine similarity between two bounded sets of vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.arrays import get_list_buffers
from skylag.llm.neighbours.centroids import unit

_QUERIES_PER_BATCH = 256


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id``, ``vector`` and its 128-bit ``key`` for finite, non-zero vectors with an id."""
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"
    return embeddings.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    ).select(
        F.col("vec_id").cast("long"),
        F.col("embedding").alias("vector"),
        F.expr(
            "concat(hex(xxhash64(embedding)), '-', hex(xxhash64(1, embedding))) AS key"
        ),
    )


def as_matrix(vectors: pa.ListArray | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padded to at least ``dimensions`` columns.

    Each row is scaled by a power of two, which preserves cosines and prevents overflow or
    underflow when squaring.
    """
    values, offsets = get_list_buffers(pa.chunked_array(vectors).combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def to_unit_vectors(
    vectors: pa.ListArray | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert to float32 unit vectors, which are precise enough for the centroid graph."""
    return unit(as_matrix(vectors, dimensions)[:, :dimensions]).astype(np.float32)


def find_top_k_matches(
    queries: np.ndarray, candidates: pa.Table, dimensions: int, k: int
) -> tuple[np.ndarray, pa.Table]:
    """Find each query's top ``k`` candidates by cosine, breaking ties by the lower ``head``.

    Returns the query index of each match, and the matching rows with their ``score``. Scores are
    recomputed per pair because matrix multiplication rounds differently from block to block.
    """
    candidates = candidates.sort_by("head")
    matrix = as_matrix(candidates["vector"], dimensions)
    unit_queries = unit(queries)[:, :dimensions]
    unit_candidates = unit(matrix).T
    batches = np.array_split(unit_queries, len(unit_queries) // _QUERIES_PER_BATCH + 1)
    top_k = np.concatenate(
        [_top_k_indices(np.round(batch @ unit_candidates, 14), k) for batch in batches]
    )
    query_indices = np.repeat(np.arange(len(queries)), top_k.shape[1])
    candidate_indices = top_k.ravel()
    dot_products = (
        queries[query_indices, :dimensions] * matrix[candidate_indices]
    ).sum(axis=1)
    norm_products = (
        np.linalg.norm(queries, axis=1)[query_indices]
        * np.linalg.norm(matrix, axis=1)[candidate_indices]
    )
    matches = candidates.drop_columns("vector").take(candidate_indices)
    return query_indices, matches.append_column(
        "score", pa.array(dot_products / norm_products)
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, preferring lower indices on ties."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(is_above | is_tied & (is_tied.cumsum(axis=1) <= remaining_slots))[
        1
    ].reshape(-1, k)
