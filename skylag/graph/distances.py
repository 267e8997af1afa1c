"""Shortest paths: multi-source by hop count, and single-source by weight."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.graph.messages import send_messages
from skylag.plans.lineage import (
    Checkpoint,
    checkpoint,
    iterate,
    repartition_across_cores,
)


def compute_hop_distances(
    links: Checkpoint,
    sources: DataFrame,
    *,
    by: Sequence[str] = (),
    max_hops: int | None = None,
    count_type: str = "double",
) -> Checkpoint:
    """Run parallel breadth-first searches, one for each distinct row of ``sources``.

    In ``sources``, ``id`` is the start vertex and the other columns identify the search. Those in
    ``by`` are also join keys that restrict which links it may use. The result has one row per
    search and visited vertex, with the minimum ``hops`` and the number of shortest ``paths`` as
    ``count_type``. Its ``depth`` metric is the maximum hop count.

    If the links can be broadcast, each search stays in one partition across iterations.
    """
    partition_keys = (
        [name for name in sources.columns if name != "id"] if links.is_small else []
    )
    initial_frontier = repartition_across_cores(sources, partition_keys).distinct()

    def expand_frontier(visited: DataFrame) -> DataFrame:
        return (
            send_messages(visited, links.join_side, active="fresh", by=by)
            .groupBy(*sources.columns)
            .agg(
                F.expr("min(hops + int(moved)) AS hops"),
                F.expr(
                    "coalesce(max(if(moved, NULL, paths)), try_sum(paths)) AS paths"
                ),
                F.expr("bool_and(moved) AS fresh"),
            )
        )

    return iterate(
        initial_frontier.selectExpr(
            "*", "0 AS hops", f"CAST(1 AS {count_type}) AS paths", "true AS fresh"
        ),
        expand_frontier,
        until=F.expr("NOT bool_or(fresh)"),
        max_steps=max_hops,
        steps_per_checkpoint=5,
        partition_by=partition_keys,
        depth=F.expr("coalesce(max(hops), 0)"),
    )


def compute_all_pairs_distances(
    links: Checkpoint,
    *,
    by: Sequence[str] = (),
    max_hops: int | None = None,
    count_type: str = "double",
) -> Checkpoint:
    """Run ``compute_hop_distances`` from every linked vertex, returned in the ``source`` column."""
    endpoints = links.frame.select(
        *by, F.explode(F.array("src", "dst")).alias("source")
    )
    sources = endpoints.withColumn("id", F.col("source"))
    return compute_hop_distances(
        links, sources, by=by, max_hops=max_hops, count_type=count_type
    )


def find_weighted_shortest_paths(
    links: DataFrame, source: str | int, max_hops: int | None = None
) -> DataFrame:
    """Find the lowest-weight path from ``source`` to each ``id``, with its ``cost`` and ``stops``.

    Uses the Bellman-Ford algorithm. Weights must be non-negative. Ties in cost are broken by fewer
    hops, so no path visits a vertex twice.
    """
    links_checkpoint = checkpoint(links)
    candidate_path = F.expr("""struct(
            cost + if(moved, weight, 0) AS cost,
            size(stops) + int(moved) AS length,
            moved AS fresh,
            if(moved, array_append(stops, id), stops) AS stops
        )""")

    def relax_edges(best_paths: DataFrame) -> DataFrame:
        messages = send_messages(best_paths, links_checkpoint.join_side, active="fresh")
        return (
            messages.groupBy("id")
            .agg(F.min(candidate_path).alias("best"))
            .select("id", "best.*")
        )

    source_df = links.sparkSession.range(1, numPartitions=1).select(
        F.lit(source).alias("id")
    )
    best_paths = iterate(
        source_df.selectExpr("id", "0D AS cost", "true AS fresh", "array(id) AS stops"),
        relax_edges,
        until=F.expr("NOT bool_or(fresh)"),
        max_steps=max_hops,
    )
    return best_paths.frame.select("id", "cost", "stops")
