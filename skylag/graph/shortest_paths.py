"""All unweighted shortest paths between two sets of vertices.

Extending full paths hop by hop would fan out over parallel edges at every step, mostly into dead
ends. Instead, a vertex-level breadth-first search finds the path length first. Paths are then
reconstructed backwards from the targets, so every partial path contributes to the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.graph.messages import send_messages
from skylag.graph.model import Condition, Graph
from skylag.plans.lineage import Checkpoint, checkpoint, iterate


@dataclass(frozen=True)
class ShortestPaths:
    """Search result holding paths of ``hops`` edges, or no paths if no target was reached."""

    graph: Graph
    hops: int
    saved_routes: Checkpoint

    def routes(self) -> DataFrame:
        """Return one row per vertex id sequence (``stops``) with its path count (``paths``).

        The count is the product of the edge counts of all hops, or null on 64-bit overflow.
        """
        return self.saved_routes.frame

    def edge_chains(self) -> DataFrame:
        """Return one row per path with its ``stops`` and edge structs ``e0``, ``e1``, etc."""
        paths_df = self.routes().select("stops")
        if self.hops == 0:
            return paths_df
        endpoints = ", ".join(
            f"stops[{hop}], stops[{hop + 1}]" for hop in range(self.hops)
        )
        hops_df = self.saved_routes.join_side.selectExpr(
            f"stack({self.hops}, {endpoints}) AS (src, dst)"
        )
        edges_df = self.graph.edges.select("src", "dst", F.struct("*").alias("edge"))
        route_edges = checkpoint(
            edges_df.join(hops_df.distinct(), ["src", "dst"], "left_semi")
        )
        for hop in range(self.hops):
            paths_df = _extend_paths(paths_df, route_edges, hop)
        return paths_df

    def paths(self) -> DataFrame:
        """Return one row per path with full vertex and edge structs: ``from, e0, v1, e1, ..., to``.

        A duplicated vertex id produces one path for each of its vertex rows.
        """
        paths_df = self.edge_chains()
        vertices_df = self.graph.vertices.select("id", F.struct("*").alias("vertex"))
        stops = {
            "from": 0,
            **{f"v{stop}": stop for stop in range(1, self.hops)},
            "to": self.hops,
        }
        columns = []
        for name, stop in stops.items():
            paths_df = paths_df.join(
                vertices_df.toDF("id", name), F.expr(f"id = stops[{stop}]")
            ).drop("id")
            columns += [name, f"e{stop}"] if stop < self.hops else [name]
        return paths_df.select(*columns)


def shortest_paths(
    graph: Graph,
    source: Condition,
    target: Condition,
    *,
    max_hops: int = 10,
    edge_filter: Condition | None = None,
) -> ShortestPaths:
    """Run a breadth-first search from the ``source`` vertices to the nearest ``target`` vertices.

    All returned paths have the same length, at most ``max_hops`` edges. The length is 0 if a vertex
    matches both conditions. ``edge_filter`` applies to every hop.
    """
    graph = graph.where_edges(edge_filter)
    targets_df = graph.vertex_ids(target).withColumn("is_target", F.lit(True))
    links = checkpoint(
        graph.links().join(targets_df.toDF("dst", "to_target"), "dst", "left")
    )

    def expand_frontier(visited_df: DataFrame) -> DataFrame:
        return (
            send_messages(visited_df, links.join_side, active="fresh")
            .groupBy("id")
            .agg(
                F.expr("min(hops + int(moved)) AS hops"),
                F.expr("bool_and(moved) AS fresh"),
                F.expr("bool_or(if(moved, to_target, is_target)) AS is_target"),
            )
        )

    sources_df = graph.vertex_ids(source).join(targets_df, "id", "left")
    visited = iterate(
        sources_df.selectExpr("id", "0 AS hops", "true AS fresh", "is_target"),
        expand_frontier,
        until=F.expr("bool_or(is_target) OR NOT bool_or(fresh)"),
        max_steps=max_hops,
        length=F.expr("min(if(is_target, hops, NULL))"),
    )
    hops = visited.metrics["length"] or 0
    return ShortestPaths(
        graph, hops, checkpoint(_backtrack_paths(visited, links, hops))
    )


def _backtrack_paths(visited: Checkpoint, links: Checkpoint, hops: int) -> DataFrame:
    nearest_targets_df = visited.frame.filter(
        F.col("is_target") & (F.col("hops") == hops)
    )
    routes_df = nearest_targets_df.selectExpr("array(id) AS stops", "1L AS paths")
    depths_df = visited.join_side.select("id", "hops")
    forward_links_df = links.subset(
        links.frame.join(depths_df.toDF("src", "src_hops"), "src")
        .join(depths_df.toDF("dst", "dst_hops"), "dst")
        .filter("dst_hops = src_hops + 1")
        .select("src", "dst", "weight")
    ).join_side
    for _ in range(hops):
        routes_df = routes_df.join(
            forward_links_df, F.expr("dst = stops[0]")
        ).selectExpr(
            "array_prepend(stops, src) AS stops", "try_multiply(paths, weight) AS paths"
        )
    return routes_df


def _extend_paths(paths_df: DataFrame, edges: Checkpoint, hop: int) -> DataFrame:
    """Join each partial path to every matching edge for the given hop.

    All paths may share the same join key, and the join multiplies rows. To avoid skew, repartition
    the paths if the edges can be broadcast; otherwise salt the edges and replicate the paths.
    """
    parallelism = paths_df.sparkSession.sparkContext.defaultParallelism
    join_condition = F.expr(f"src = stops[{hop}] AND dst = stops[{hop + 1}]")
    if edges.is_small:
        joined_df = paths_df.repartition(parallelism).join(
            edges.join_side, join_condition
        )
    else:
        salted_df = edges.frame.withColumn(
            "edge_salt", F.pmod(F.hash(F.to_json("edge")), parallelism)
        )
        replicated_df = paths_df.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(parallelism - 1)))
        )
        joined_df = replicated_df.join(
            salted_df, join_condition & F.expr("salt = edge_salt")
        )
    return joined_df.select(*paths_df.columns, F.col("edge").alias(f"e{hop}"))
