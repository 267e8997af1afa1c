"""Exact betweenness centrality (Brandes, 2001), computed for all sources in parallel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.graph.distances import compute_all_pairs_distances
from skylag.graph.messages import send_messages
from skylag.graph.model import reverse_links
from skylag.plans.lineage import checkpoint, iterate


def compute_betweenness(links: DataFrame) -> DataFrame:
    """For each linked ``id``, sum the fractions of unweighted shortest paths that pass through it.

    A forward BFS counts the shortest paths from each source. A backward pass then accumulates
    dependencies, starting at the deepest level. Each vertex sends its predecessors its per-path
    dependency: the reciprocal of its path count, for paths that end there, plus the total received
    from its successors (``onward``).
    """
    links_checkpoint = checkpoint(links.select("src", "dst"))
    distances = compute_all_pairs_distances(links_checkpoint)
    depth = distances.metrics["depth"]
    reversed_links = reverse_links(links_checkpoint.join_side)

    def accumulate_dependencies(state: DataFrame) -> DataFrame:
        return (
            send_messages(state, reversed_links, active="turn = 0")
            .groupBy("source", "id")
            .agg(
                F.expr("max(if(moved, NULL, paths)) AS paths"),
                F.expr("max(if(moved, NULL, turn)) - 1 AS turn"),
                F.expr("sum(if(moved, 0, onward)) AS kept"),
                F.expr("sum(if(moved, 1 / paths + onward, 0)) AS told"),
            )
            .filter("turn IS NOT NULL")
            .selectExpr(
                "source", "id", "paths", "turn", "if(turn = 0, told, kept) AS onward"
            )
        )

    initial_state = distances.frame.selectExpr(
        "source", "id", "paths", f"{depth} - hops turn", "0D onward"
    )
    dependencies = iterate(
        initial_state,
        accumulate_dependencies,
        max_steps=max(depth - 1, 0),
        steps_per_checkpoint=6,
        partition_by=["source"] if links_checkpoint.is_small else (),
    )
    return dependencies.frame.groupBy("id").agg(
        F.expr("sum(paths * onward) AS betweenness")
    )
