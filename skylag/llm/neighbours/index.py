"""Build, calibrate and search the posting list index (based on Chen et al., "SPANN", 2021)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.llm.arrays import build_list_array, lengths_to_offsets
from skylag.llm.neighbours.centroids import CentroidGraph, fit_balanced_centroids
from skylag.llm.neighbours.vectors import (
    as_matrix,
    find_top_k_matches,
    to_unit_vectors,
    select_valid_vectors,
)
from skylag.llm.tasks import Columns, map_batches
from skylag.operators.skew import salted_join
from skylag.plans.lineage import materialize

_TUNING_QUERIES = 400
_SAMPLES_PER_LIST = 8
_ROWS_PER_BATCH = 2048
_QUERY_KEYS = ["query_id", "query_key"]


@dataclass(frozen=True)
class Probing:
    """Of a query's ``width`` nearest lists, probe those within ``ratio`` times the minimum distance."""

    width: int
    ratio: float
    measured_recall: float | None = None


@dataclass(frozen=True)
class PostingIndex:
    """An inverted index that assigns ``vec_id``/``embedding`` rows to the nearest balanced centroids.

    Rows are excluded if their id is null or their vector is null, zero, or has a null or non-finite
    component. Shorter vectors are zero-padded. Identical vectors share one posting, and duplicate
    rows count once.
    """

    graph: CentroidGraph
    postings: DataFrame
    """One row per distinct ``vector``, with its ``key``, minimum id (``head``) and ``lists``."""
    holders: DataFrame
    """Mapping from each ``vec_id`` to its vector's ``key``."""
    trials: pa.Table
    """A small sample of postings used as queries to measure recall."""

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        *,
        sample_values: int = 1 << 22,
        replicas: int = 8,
        border_ratio: float = 1.25,
        seed: int = 0,
    ) -> PostingIndex:
        """Fit about ``2 * sqrt(n)`` centroids on a sample, then assign every vector to its lists.

        The sample holds at most ``sample_values`` components in total, and there is at most one
        list per eight sampled vectors. A vector is also replicated to lists whose centroid is
        within ``border_ratio`` times its minimum distance, up to ``replicas`` lists in total.
        """
        valid_vectors = select_valid_vectors(embeddings)
        by_key = valid_vectors.groupBy("key").agg(
            F.min("vec_id").alias("head"), F.first("vector")
        )
        distinct_vectors = materialize(by_key.toDF("key", "head", "vector"), "vectors")
        num_vectors, dimensions = distinct_vectors.selectExpr(
            "count(*)", "nvl(max(size(vector)), 1)"
        ).first()
        train_size = min(num_vectors, max(1, sample_values // dimensions))
        sample = _sample_rows(
            distinct_vectors, num_vectors, train_size + _TUNING_QUERIES
        )
        points = to_unit_vectors(sample["vector"][:train_size], dimensions)
        num_lists = max(
            1,
            min(
                math.ceil(2 * math.sqrt(num_vectors)), len(points) // _SAMPLES_PER_LIST
            ),
        )
        graph = CentroidGraph.of(
            fit_balanced_centroids(points, num_lists, np.random.default_rng(seed))
        )
        graph_bc = embeddings.sparkSession.sparkContext.broadcast(graph)

        def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for chunk in _split_batches(batches):
                points = to_unit_vectors(chunk["vector"], dimensions)
                assignments = graph_bc.value.assign(points, replicas, border_ratio)
                yield dict(zip(chunk.column_names, chunk.columns)) | {
                    "lists": assignments
                }

        postings = map_batches(
            distinct_vectors,
            assign_lists,
            f"{distinct_vectors.schema.toDDL()}, lists array<int>",
        )
        id_mapping = materialize(
            valid_vectors.select("key", "vec_id").distinct(), "vector-holders"
        )
        return cls(
            graph,
            materialize(postings, "postings"),
            id_mapping,
            sample[-_TUNING_QUERIES:],
        )

    @property
    def dimensions(self) -> int:
        """The number of components in the longest indexed vector."""
        return self.graph.centroids.shape[1]

    def calibrate(self, k: int, recall: float = 0.98) -> Probing:
        """Return the narrowest probing that reaches the target ``recall`` at ``k``.

        Recall is measured on a few hundred indexed vectors against a brute-force search of all the
        others. The miss budget is split evenly between the graph search width and the ratio.
        """
        ground_truth = self._true_neighbours(k)
        num_lists = len(self.graph.centroids)
        if not ground_truth:
            return Probing(num_lists, math.inf, 1.0)
        points = to_unit_vectors(self.trials["vector"], self.dimensions)
        width = 8
        while True:
            centroid_ids, distances = self.graph.nearest(points, width)
            ratios = distances / distances[:, :1]
            required_ratios = np.sort(
                [
                    ratios[q][np.isin(centroid_ids[q], lists)].min(initial=np.inf)
                    for q, lists in ground_truth
                ]
            )
            if (
                np.isfinite(required_ratios).mean() >= (1 + recall) / 2
                or width >= num_lists
            ):
                ratio = float(
                    required_ratios[math.ceil(recall * len(required_ratios)) - 1]
                )
                return Probing(width, ratio, float(np.mean(required_ratios <= ratio)))
            width += width // 2

    def search(
        self,
        queries: DataFrame,
        k: int,
        probing: Probing | None = None,
        *,
        tile: int = 4096,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score`` of the top ``k`` found.

        ``queries`` has the same columns and exclusion rules as the indexed rows. Ties are broken by
        the smaller id. A row with the query's own id and vector is excluded. Fewer than ``k`` rows
        are returned only if the index has no more. Each task compares about ``tile`` queries with
        ``tile`` postings, regardless of list skew. Without ``probing``, the index is calibrated first.
        """
        if k < 1:
            raise ValueError("at least one neighbour must be asked for")
        probes = materialize(
            self._probes(queries, k, probing or self.calibrate(k)), "probes"
        )
        # Fetch k + 1, here and below, because one match may be the query itself.
        nearest = self._nearest_postings(probes, k + 1, tile)
        id_mapping = _top_k_per_group(
            self.holders, Window.partitionBy("key").orderBy("vec_id"), k + 1
        )
        matches = salted_join(
            nearest.drop("rank"), id_mapping.drop("rank"), ["key"], "query_id"
        )
        neighbours = matches.filter("vec_id != query_id OR key != query_key")
        ranked = _top_k_per_group(
            neighbours,
            Window.partitionBy(*_QUERY_KEYS).orderBy(F.desc("score"), "vec_id"),
            k,
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    def _probes(self, queries: DataFrame, k: int, probing: Probing) -> DataFrame:
        """Add the ``lists`` to probe for each query, always enough to cover ``k`` other postings."""
        primary_counts = np.zeros(len(self.graph.centroids), np.int64)
        for list_id, count in (
            self.postings.groupBy(F.col("lists")[0]).count().collect()
        ):
            primary_counts[list_id] = count
        width = max(
            probing.width,
            int(np.searchsorted(np.sort(primary_counts).cumsum(), k + 1)) + 1,
        )
        graph_bc = queries.sparkSession.sparkContext.broadcast(self.graph)
        dimensions = self.dimensions

        def select_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for chunk in _split_batches(batches):
                points = to_unit_vectors(chunk["vector"], dimensions)
                centroid_ids, distances = graph_bc.value.nearest(points, width)
                needed_for_k = (
                    primary_counts[centroid_ids].cumsum(axis=1)
                    - primary_counts[centroid_ids]
                    <= k
                )
                should_probe = needed_for_k | (
                    distances / distances[:, :1] <= probing.ratio
                )
                lists = build_list_array(
                    centroid_ids[should_probe],
                    lengths_to_offsets(should_probe.sum(axis=1)),
                )
                yield dict(zip(chunk.column_names, chunk.columns)) | {"lists": lists}

        valid_queries = select_valid_vectors(queries).dropDuplicates(["vec_id", "key"])
        valid_queries = valid_queries.selectExpr(
            "vec_id AS query_id", "key AS query_key", "vector"
        )
        return map_batches(
            valid_queries,
            select_lists,
            f"{valid_queries.schema.toDDL()}, lists array<int>",
        )

    def _nearest_postings(self, probes: DataFrame, k: int, tile: int) -> DataFrame:
        """Return each query's top ``k`` postings.

        The nearest list is scanned first to set a minimum score (``floor``) for the other lists.
        """

        def select_top_k(matches: DataFrame) -> DataFrame:
            deduplicated = matches.groupBy(*_QUERY_KEYS, "key", "head").agg(
                F.max("score").alias("score")
            )
            window = Window.partitionBy(*_QUERY_KEYS).orderBy(
                F.desc("score"), "head", "key"
            )
            return _top_k_per_group(deduplicated, window, k)

        primary_probes = probes.withColumns(
            {"lists": F.slice("lists", 1, 1), "floor": F.lit(-math.inf)}
        )
        primary_matches = materialize(
            select_top_k(self._scan_lists(primary_probes, k, tile)), "home-matches"
        )
        min_scores = primary_matches.filter(F.col("rank") == k).selectExpr(
            *_QUERY_KEYS, "score AS floor"
        )
        remaining_probes = (
            probes.join(min_scores, _QUERY_KEYS, "left")
            .fillna(-math.inf, ["floor"])
            .withColumn("lists", F.slice("lists", 2, F.size("lists")))
        )
        return select_top_k(
            primary_matches.drop("rank").union(
                self._scan_lists(remaining_probes, k, tile)
            )
        )

    def _scan_lists(self, probes: DataFrame, k: int, tile: int) -> DataFrame:
        """Return each query's top ``k`` matches in every page of every list that it probes."""
        list_queries, list_postings = (
            df.withColumn("list_id", F.explode("lists")).drop("lists")
            for df in (probes, self.postings)
        )

        def count_splits(df: DataFrame, count_col: str) -> DataFrame:
            return df.groupBy("list_id").agg(
                F.ceil(F.count("*") / tile).alias(count_col)
            )

        # Safe to collect: at most one row per centroid.
        layout = (
            count_splits(list_queries, "blocks")
            .join(count_splits(list_postings, "pages"), "list_id")
            .toArrow()
        )

        def assign_tiles(
            df: DataFrame, split_col: str, replica_col: str, hash_cols: str
        ) -> DataFrame:
            layout_df = F.broadcast(df.sparkSession.createDataFrame(layout))
            return df.join(layout_df, "list_id").selectExpr(
                *df.columns,
                f"pmod(xxhash64({hash_cols}), {split_col}s) AS {split_col}",
                f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}",
            )

        dimensions = self.dimensions

        def scan_tile(block: pa.Table, page: pa.Table) -> pa.Table:
            queries = as_matrix(block["vector"], dimensions)
            query_indices, matches = find_top_k_matches(queries, page, dimensions, k)
            columns = {name: block[name].take(query_indices) for name in _QUERY_KEYS}
            columns |= {name: matches[name] for name in ("key", "head", "score")}
            meets_min_score = (
                matches["score"].to_numpy() >= block["floor"].to_numpy()[query_indices]
            )
            return pa.table(columns).filter(meets_min_score)

        blocks = assign_tiles(list_queries, "block", "page", "query_id, query_key")
        pages = assign_tiles(list_postings, "page", "block", "key")
        tile_keys = ["list_id", "page", "block"]
        schema = "query_id long, query_key string, key string, head long, score double"
        return (
            blocks.groupBy(*tile_keys)
            .cogroup(pages.groupBy(*tile_keys))
            .applyInArrow(scan_tile, schema)
        )

    def _true_neighbours(self, k: int) -> list[tuple[int, list[int]]]:
        """Return (query index, list ids) for each tuning query's exact ``k`` nearest other postings."""
        dimensions = self.dimensions
        query_keys = self.trials["key"].to_pylist()
        spark = self.postings.sparkSession
        queries_bc = spark.sparkContext.broadcast(
            as_matrix(self.trials["vector"], dimensions)
        )

        def scan_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for chunk in _split_batches(batches):
                query_indices, matches = find_top_k_matches(
                    queries_bc.value, pa.table(chunk), dimensions, k + 1
                )
                is_not_self = (
                    np.array(query_keys, object)[query_indices]
                    != matches["key"].to_numpy()
                )
                neighbours = matches.append_column(
                    "trial", pa.array(query_indices)
                ).filter(is_not_self)
                yield {
                    name: neighbours[name].combine_chunks()
                    for name in neighbours.column_names
                }

        schema = "trial long, head long, score double, lists array<int>"
        window = Window.partitionBy("trial").orderBy(F.desc("score"), "head")
        nearest = _top_k_per_group(
            map_batches(self.postings, scan_postings, schema), window, k
        )
        return nearest.select("trial", "lists").collect()


def _top_k_per_group(df: DataFrame, window: Window, k: int) -> DataFrame:
    """Return each group's first ``k`` rows with their ``rank``. Spark also limits before the shuffle."""
    return df.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)


def _sample_rows(
    distinct_vectors: DataFrame, num_vectors: int, sample_size: int
) -> pa.Table:
    """Collect at most ``sample_size`` rows in a deterministic pseudo-random order."""
    hash_bucket = F.pmod(F.xxhash64("key"), F.lit(max(num_vectors, 1)))
    return (
        distinct_vectors.filter(hash_bucket < sample_size)
        .toArrow()
        .sort_by("key")[:sample_size]
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield batch.slice(start, _ROWS_PER_BATCH)
