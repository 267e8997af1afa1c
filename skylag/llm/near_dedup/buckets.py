"""Cluster LSH buckets into verified edges without enumerating all pairs or missing a connection.

Each member is first verified against the minimum node in its bucket, which connects most
near-duplicate groups regardless of size. Edges can only be missing from buckets that still span
multiple components, so those are searched exhaustively in tiles.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.corpus import compacted, join_texts
from skylag.llm.grid import ROUTED_BLOCK_SCHEMA, ShuffleGrid, KeyedSums
from skylag.llm.near_dedup.components import find_roots, with_root
from skylag.llm.near_dedup.signatures import Similarity
from skylag.llm.near_dedup.tiles import find_links_in_tiles
from skylag.llm.tasks import Columns, map_batches, iter_text_slices
from skylag.operators.skew import join_group_aggregates, salted_join
from skylag.plans.lineage import Checkpoint, materialize

_SHINGLES_PER_TASK = 1 << 20
# A member's weight is its shingle count divided by this, rounded up, so long texts get smaller tiles.
_SHINGLES_PER_WEIGHT = 2048


def cluster_shingle_sets(
    shingle_sets: DataFrame, texts: DataFrame, similarity: Similarity, tile: int
) -> Checkpoint:
    """Cluster similar sets that share a bucket and return their roots, as ``find_roots`` does.

    ``shingle_sets`` has one row per distinct set, with a ``node`` id, a ``row_key`` and the
    signature columns. ``texts`` maps each ``row_key`` to its ``text``.
    """
    node_buckets = shingle_sets.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = compacted(
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("lowest"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = materialize(
        join_group_aggregates(
            node_buckets,
            shared_buckets,
            ["bucket"],
            size=F.col("size"),
            spread_by="node",
        ),
        "bucket-members",
    )
    candidates = compacted(
        shingle_sets.select("node", "row_key", "n_shingles").join(
            members.select("node").distinct(), "node"
        )
    )
    texts = materialize(
        join_texts(candidates, texts).select("node", "text"), "candidate-texts"
    )

    star_pairs = (
        members.filter("node != lowest")
        .selectExpr("node AS high", "lowest AS low")
        .distinct()
    )
    roots = find_roots(_verify_candidate_pairs(star_pairs, texts, similarity).frame)
    node_roots = with_root(candidates.frame.drop("row_key"), roots)
    remaining_members = members.filter("size > 2 AND node != lowest").select(
        "bucket", "node"
    )
    multi_root_members = _get_multi_root_bucket_members(
        remaining_members.join(node_roots, "node"), tile
    )
    if multi_root_members.metrics["crowded"]:
        multi_root_members = _prune_isolated_sets(
            multi_root_members.frame, texts, similarity, tile
        )
    if not multi_root_members.row_count:
        return roots
    with_sketches = multi_root_members.frame.join(
        shingle_sets.select("node", "sketch"), "node"
    )
    extra_edges = compacted(
        find_links_in_tiles(with_sketches, texts, similarity, tile).distinct()
    )
    if not extra_edges.row_count:
        return roots
    return find_roots(extra_edges.frame.union(roots.frame.select("node", "root")))


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> Checkpoint:
    """Return the pairs whose exact, unhashed shingle sets meet the similarity threshold."""

    def select_texts(endpoint: str) -> DataFrame:
        return texts.select("node", F.col("text").cast("binary")).toDF(
            endpoint, f"{endpoint}_text"
        )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        get_shingles = lru_cache(maxsize=4)(similarity.shingles)
        for batch in batches:
            text_pairs = zip(batch["high_text"], batch["low_text"])
            is_match = [
                similarity.holds(get_shingles(a.as_py()), get_shingles(b.as_py()))
                for a, b in text_pairs
            ]
            yield {
                endpoint: batch[endpoint].filter(is_match)
                for endpoint in ("high", "low")
            }

    with_high_text = pairs.join(select_texts("high"), "high")
    with_both_texts = salted_join(
        with_high_text, select_texts("low"), ["low"], spread_by="high"
    )
    return compacted(map_batches(with_both_texts, verify, "high long, low long"))


def _get_multi_root_bucket_members(members: DataFrame, tile: int) -> Checkpoint:
    """Return the members of buckets that span multiple components.

    Adds the root of the bucket's heaviest component (``main``), the weight of that component
    (``insiders``) and the total weight of the other components (``outsiders``).
    """
    bucket_stats = compacted(
        members.groupBy("bucket", "root")
        .agg(F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_WEIGHT)).alias("weight"))
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(weight, root)).root AS main"),
            F.expr("max(weight) AS insiders"),
            F.expr("sum(weight) - max(weight) AS outsiders"),
        )
        .filter("outsiders > 0")
    )
    total_weight = F.col("insiders") + F.col("outsiders")
    with_stats = join_group_aggregates(
        members, bucket_stats, ["bucket"], size=total_weight, spread_by="node"
    )
    return compacted(with_stats, crowded=F.count_if(F.col("outsiders") > tile) > 0)


def _prune_isolated_sets(
    members: DataFrame, texts: DataFrame, similarity: Similarity, tile: int
) -> Checkpoint:
    """Prune oversized buckets in which dissimilar texts collide because of shared boilerplate.

    A set with too many shingles exclusive to it cannot match any other set in those buckets.
    The filter is exact and runs in linear time.
    """
    is_oversized = F.col("outsiders") > tile
    candidates = compacted(
        members.filter(is_oversized).select("node", "n_shingles").distinct(),
        shingles=F.sum("n_shingles"),
    )
    candidate_texts = texts.join(candidates.join_side, "node", "left_semi")
    grid = ShuffleGrid.of(candidates.metrics["shingles"] / _SHINGLES_PER_TASK)
    isolated_nodes = (
        _count_exclusive_shingles(candidate_texts, similarity, grid)
        .join(candidates.frame, "node")
        .filter(f"100 * (n_shingles - own) < {similarity.min_percent} * n_shingles")
        .selectExpr("node", "true AS loner")
    )
    remaining = members.join(isolated_nodes, "node", "left").filter(
        ~is_oversized | F.isnull("loner")
    )
    pruned = compacted(remaining.select("bucket", "node", "n_shingles", "root"))
    return _get_multi_root_bucket_members(pruned.frame, tile)


def _count_exclusive_shingles(
    texts: DataFrame, similarity: Similarity, grid: ShuffleGrid
) -> DataFrame:
    """Count each ``node``'s shingles that occur in no other input text, as column ``own``."""

    def route_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_slices(batches):
            hashed_sets = list(similarity.hashed_shingles(chunk["text"]))
            nodes = np.repeat(chunk["node"].to_numpy(), list(map(len, hashed_sets)))
            occurrences = KeyedSums(
                [np.concatenate(hashed_sets)], [np.ones_like(nodes), nodes]
            )
            yield from grid.address(KeyedSums.sum_of([occurrences]))

    def count_exclusive_per_node(shingle_totals: KeyedSums) -> Columns:
        doc_frequencies, node_id_sums = shingle_totals.sums
        nodes, counts = np.unique(
            node_id_sums[doc_frequencies == 1], return_counts=True
        )
        return {"node": nodes, "own": counts}

    routed_blocks = map_batches(texts, route_shingles, ROUTED_BLOCK_SCHEMA)
    partial_counts = grid.add_up(
        routed_blocks, count_exclusive_per_node, "node long, own long"
    )
    return partial_counts.groupBy("node").agg(F.sum("own").alias("own"))
