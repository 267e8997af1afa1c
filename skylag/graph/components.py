"""Weakly and strongly connected components."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.graph.messages import send_messages
from skylag.graph.model import Graph, get_endpoints
from skylag.plans.lineage import Checkpoint, checkpoint, iterate

# Label propagation directions, each given as (from, to) pairs of link columns.
_DIRECTED_ORIENTATIONS = {"forward": [("src", "dst")], "backward": [("dst", "src")]}
_ALL_ORIENTATIONS = _DIRECTED_ORIENTATIONS | {
    "undirected": [("src", "dst"), ("dst", "src")]
}


def connected_components(graph: Graph) -> DataFrame:
    """Return each vertex's weak and strong component, labelled by lowest id, and their sizes.

    The minimum id is propagated forward and backward along the links. A vertex that gets the same
    label in both directions belongs to that label's strong component. Vertices with different label
    pairs cannot share a strong component, so the links between them are dropped and the process
    repeats on the remaining links.
    """
    links = checkpoint(graph.links().filter("src != dst").select("src", "dst"))
    labels = _propagate_min_labels(links.frame, _ALL_ORIENTATIONS)
    weak_components = labels.frame.selectExpr("id", "undirected AS weak_component")
    strong_component_dfs = []
    while True:
        resolved = labels.frame.filter("forward = backward")
        strong_component_dfs.append(
            resolved.selectExpr("id", "forward AS strong_component")
        )
        links = checkpoint(_get_unresolved_links(links.frame, labels))
        if not links.row_count:
            break
        labels = _propagate_min_labels(links.frame, _DIRECTED_ORIENTATIONS)

    members = checkpoint(
        graph.vertex_ids()
        .join(weak_components, "id", "left")
        .join(reduce(DataFrame.unionByName, strong_component_dfs), "id", "left")
        .selectExpr(
            "id",
            "coalesce(weak_component, id) AS weak_component",
            "coalesce(strong_component, id) AS strong_component",
        )
    ).frame
    with_sizes = members
    for kind in ("weak", "strong"):
        sizes = members.groupBy(f"{kind}_component").agg(
            F.count("*").alias(f"{kind}_size")
        )
        with_sizes = with_sizes.join(sizes, f"{kind}_component")
    return with_sizes.select(
        "id", "weak_component", "weak_size", "strong_component", "strong_size"
    )


def _propagate_min_labels(
    links: DataFrame, orientations: dict[str, list[tuple[str, str]]]
) -> Checkpoint:
    """Return the minimum id that can reach each linked ``id``, with one column per orientation."""
    stack_rows = [
        f"'{orientation}', {from_col}, {to_col}"
        for orientation, pairs in orientations.items()
        for from_col, to_col in pairs
    ]
    oriented_links = checkpoint(
        links.selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (way, src, dst)"
        )
    )

    def propagate(labels: DataFrame) -> DataFrame:
        return (
            send_messages(labels, oriented_links.join_side, active="fresh", by=["way"])
            .groupBy("way", "id")
            .agg(
                F.expr("min(label) AS label"),
                F.expr("min(label) < min(if(moved, NULL, label)) AS fresh"),
            )
        )

    initial_labels = get_endpoints(oriented_links.frame, ["way"]).selectExpr(
        "*", "id AS label", "true AS fresh"
    )
    partition_keys = ["way"] if oriented_links.is_small else ()
    labels = iterate(
        initial_labels,
        propagate,
        until=F.expr("NOT bool_or(fresh)"),
        partition_by=partition_keys,
    ).frame
    pivot_exprs = [
        F.expr(f"min(if(way = '{orientation}', label, NULL)) AS {orientation}")
        for orientation in orientations
    ]
    return checkpoint(labels.groupBy("id").agg(*pivot_exprs))


def _get_unresolved_links(links: DataFrame, labels: Checkpoint) -> DataFrame:
    unresolved = labels.join_side.filter("forward != backward").select(
        "id", "forward", "backward"
    )
    return (
        links.join(unresolved.withColumnRenamed("id", "src"), "src")
        .join(unresolved.withColumnRenamed("id", "dst"), ["dst", "forward", "backward"])
        .select("src", "dst")
    )
