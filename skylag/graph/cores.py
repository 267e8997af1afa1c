"""Per-vertex cohesion metrics: triangle counts, clustering coefficients and k-core numbers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.graph.detours import find_detours
from skylag.graph.messages import send_messages
from skylag.graph.model import Graph
from skylag.plans.lineage import Checkpoint, checkpoint, iterate


def compute_cohesion_metrics(graph: Graph) -> DataFrame:
    """Compute ``neighbours``, ``triangles``, ``clustering`` and ``core_number`` for each vertex.

    Edge direction, parallel edges and self-loops are ignored.
    """
    symmetrize_sql = "stack(2, src, dst, 1, dst, src, 1) AS (src, dst, weight)"
    links = checkpoint(
        graph.links().filter("src != dst").selectExpr(symmetrize_sql).distinct()
    )
    vertex_id = F.col("src").alias("id")
    degrees = links.frame.groupBy(vertex_id).agg(F.count("*").alias("neighbours"))
    triangles = (
        find_detours(links)
        .groupBy(vertex_id)
        .agg(F.expr("count(*) DIV 2 AS triangles"))
    )
    return (
        graph.vertex_ids()
        .join(degrees, "id", "left")
        .join(triangles, "id", "left")
        .selectExpr(
            "*",
            "try_divide(2 * triangles, neighbours * (neighbours - 1)) AS clustering",
        )
        .join(_compute_core_numbers(links, degrees), "id", "left")
        .fillna(0)
    )


def _compute_core_numbers(links: Checkpoint, degrees: DataFrame) -> DataFrame:
    """Lower each vertex's bound from its degree to its neighbours' h-index until convergence."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy("id").orderBy(F.desc("bound"))
    )

    def tighten_bounds(bounds: DataFrame) -> DataFrame:
        return (
            send_messages(bounds, links.join_side)
            .groupBy("id", "bound")
            .agg(
                F.expr("count_if(moved) AS count"), F.expr("NOT bool_and(moved) AS own")
            )
            .withColumn("supported", F.least("bound", cumulative_count))
            .groupBy("id")
            .agg(
                F.expr("max(supported) AS bound"),
                F.expr("max(supported) < max(if(own, bound, NULL)) AS sunk"),
            )
        )

    initial_bounds = degrees.withColumnRenamed("neighbours", "bound")
    converged = iterate(
        initial_bounds, tighten_bounds, until=F.expr("NOT bool_or(sunk)")
    )
    return converged.frame.selectExpr("id", "int(bound) AS core_number")
