"""Fixed-iteration, per-group and personalized PageRank."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.graph.messages import send_messages
from skylag.graph.model import Graph, get_endpoints
from skylag.plans.lineage import Checkpoint, checkpoint, iterate


def pagerank(
    graph: Graph, *, reset: float = 0.15, iterations: int = 5, weight: str | None = None
) -> DataFrame:
    """Compute the ``pagerank`` of every vertex ``id``, including isolated vertices.

    Ranks start at 1. Each iteration sets them to ``reset + (1 - reset) * inflow``. A vertex splits
    its rank over its outgoing edges, equally or in proportion to the ``weight`` column; dangling
    vertices contribute nothing. The final ranks are normalized once to sum to the vertex count.
    """
    _validate_reset_probability(reset)
    transitions = _normalize_out_weights(graph.links(weight))
    ranks = _iterate_ranks(
        graph.vertex_ids(), transitions, reset, iterations, mean=F.avg("rank")
    )
    mean_rank = F.lit(ranks.metrics["mean"]).cast("double")
    return ranks.frame.select("id", F.try_divide("rank", mean_rank).alias("pagerank"))


def pagerank_by(
    links: DataFrame, by: Sequence[str], *, reset: float = 0.15, iterations: int = 5
) -> DataFrame:
    """Compute ``pagerank`` in a single loop for each subgraph of links grouped by ``by``."""
    _validate_reset_probability(reset)
    transitions = _normalize_out_weights(links, by)
    ranks = _iterate_ranks(
        get_endpoints(transitions.frame, by), transitions, reset, iterations, by
    )
    mean_rank = F.avg("rank").over(Window.partitionBy(*by))
    return ranks.frame.select(
        *by, "id", F.try_divide("rank", mean_rank).alias("pagerank")
    )


def personalized_pagerank(
    links: DataFrame, source: str | int, *, reset: float = 0.15, tolerance: float = 1e-4
) -> DataFrame:
    """Compute each ``id``'s stationary probability (``score``) in a random walk from ``source``.

    The walk restarts at ``source`` with probability ``reset``, and always from a dangling vertex.
    Iteration stops once every reachable vertex has a score and the L1 error is guaranteed to be at
    most ``tolerance``.
    """
    if not 0 < reset <= 1 or tolerance <= 0:
        raise ValueError("reset must be above 0 and at most 1, and tolerance above 0")
    source_df = links.sparkSession.range(1, numPartitions=1).select(
        F.lit(source).alias("id")
    )
    checkpointed_links = checkpoint(links.select("src", "dst", "weight")).frame
    dangling_vertices = source_df.union(checkpointed_links.select("dst")).subtract(
        checkpointed_links.select("src")
    )
    transitions = _normalize_out_weights(
        checkpointed_links.union(
            dangling_vertices.select("id", F.lit(source), F.lit(1))
        )
    )
    restart = F.when(F.col("id") == source, reset).otherwise(0.0)
    score = restart + (1 - reset) * F.expr("coalesce(sum(score * share), 0)")
    previous_score = F.expr("max(if(moved, NULL, score)) AS previous")

    def update_scores(scores: DataFrame) -> DataFrame:
        return (
            send_messages(scores, transitions.join_side)
            .groupBy("id")
            .agg(score.alias("score"), previous_score)
        )

    # Each iteration scales the error by at most 1 - reset, so the last delta bounds the remainder.
    error_bound = F.expr("sum(abs(score - previous))") * ((1 - reset) / reset)
    converged = iterate(
        source_df.withColumn("score", F.lit(1.0)),
        update_scores,
        until=(error_bound <= tolerance) & F.expr("count(previous) = count(*)"),
    )
    return converged.frame.select("id", "score")


def _validate_reset_probability(reset: float) -> None:
    if not 0 <= reset <= 1:
        raise ValueError("reset must be between 0 and 1")


def _normalize_out_weights(links: DataFrame, by: Sequence[str] = ()) -> Checkpoint:
    """Compute each link's ``share`` of the total outgoing weight of its ``src``."""
    out_weight = F.sum("weight").over(Window.partitionBy(*by, "src"))
    share = F.try_divide("weight", out_weight).alias("share")
    return checkpoint(links.select(*by, "src", "dst", share))


def _iterate_ranks(
    vertices: DataFrame,
    transitions: Checkpoint,
    reset: float,
    iterations: int,
    by: Sequence[str] = (),
    **metrics: Column,
) -> Checkpoint:
    rank = (reset + (1 - reset) * F.expr("coalesce(sum(rank * share), 0)")).alias(
        "rank"
    )

    def update_ranks(ranks: DataFrame) -> DataFrame:
        return (
            send_messages(ranks, transitions.join_side, by=by)
            .groupBy(*by, "id")
            .agg(rank)
        )

    return iterate(
        vertices.withColumn("rank", F.lit(1.0)),
        update_ranks,
        max_steps=iterations,
        steps_per_checkpoint=5,
        partition_by=by if transitions.is_small else (),
        **metrics,
    )
