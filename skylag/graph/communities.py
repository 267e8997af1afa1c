"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Vertices move to the neighbouring community with the highest modularity gain, then each community
is collapsed into one vertex, and the process repeats. A final refinement pass lets the original
vertices move again. Updates are synchronous, so only a pseudo-random half of the vertices may move
in each sweep; otherwise neighbours could oscillate between communities indefinitely. The result
depends on this random selection, so several trials run in the same Spark jobs and the one with the
highest modularity is returned.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.graph.messages import send_messages
from skylag.graph.model import reverse_links
from skylag.plans.lineage import (
    Checkpoint,
    checkpoint,
    repartition_across_cores,
    materialize,
)


@dataclass(frozen=True)
class _CommunityAssignment:
    modularity: float
    members: DataFrame


def detect_communities(
    links: DataFrame,
    *,
    trials: int = 8,
    sweeps: int = 4,
    min_gain: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Return each linked ``id`` with its ``degree`` and ``community`` (the lowest member id).

    Link direction is ignored. Each level runs ``sweeps`` sweeps, and levels are added until the
    modularity improves by less than ``min_gain``.
    """
    if trials < 1 or sweeps < 1 or min_gain <= 0:
        raise ValueError("trials, sweeps and min_gain must be positive")
    directed = checkpoint(
        links.select("src", "dst", "weight"), total=F.sum("weight") * 2
    )
    total_degree = directed.metrics["total"]
    undirected = directed.frame.unionByName(reverse_links(directed.frame))
    base_links = checkpoint(
        undirected.selectExpr(f"explode(sequence(1, {trials})) AS trial", "*")
    )
    members = _init_singleton_communities(base_links.frame)
    if not total_degree:
        return members.selectExpr("id", "degree", "label AS community")

    level_links, assignments = base_links, []
    while (
        len(assignments) < 2
        or assignments[-1].modularity - assignments[-2].modularity >= min_gain
    ):
        level_members = _run_local_moving(
            _init_singleton_communities(level_links.frame),
            level_links,
            total_degree,
            sweeps,
            f"{seed}/{len(assignments)}",
        )
        level_links = checkpoint(
            _aggregate_communities(level_links.frame, level_members)
        )
        label_mapping = level_members.selectExpr(
            "trial", "id AS label", "label AS merged"
        )
        members = members.join(label_mapping, ["trial", "label"]).selectExpr(
            "trial", "id", "degree", "merged AS label"
        )
        assignments.append(_select_best_trial(members, level_links.frame, total_degree))
    refined = _run_local_moving(
        members, base_links, total_degree, sweeps, f"{seed}/{len(assignments)}"
    )
    assignments.append(
        _select_best_trial(
            refined, _aggregate_communities(base_links.frame, refined), total_degree
        )
    )

    best_members = max(
        assignments, key=lambda assignment: assignment.modularity
    ).members
    community_ids = best_members.groupBy("label").agg(F.min("id").alias("community"))
    return best_members.join(community_ids, "label").select("id", "degree", "community")


def _init_singleton_communities(links: DataFrame) -> DataFrame:
    degrees = links.groupBy("trial", "src").agg(F.sum("weight").alias("degree"))
    return degrees.selectExpr("trial", "src AS id", "degree", "src AS label")


def _run_local_moving(
    state: DataFrame, links: Checkpoint, total_degree: float, sweeps: int, salt: str
) -> DataFrame:
    """Return the community ``label`` per ``trial`` and ``id`` after ``sweeps`` sweeps."""
    neighbours = links.join_side.filter("src != dst")
    state = repartition_across_cores(state, ["trial"] if links.is_small else ())
    for sweep_index in range(sweeps):
        state = _run_sweep(state, neighbours, total_degree, f"{salt}/{sweep_index}")
    return materialize(state, "community-labels")


def _run_sweep(
    state: DataFrame, neighbours: DataFrame, total_degree: float, salt: str
) -> DataFrame:
    volume = F.sum("degree").over(Window.partitionBy("trial", "label"))
    candidates = (
        send_messages(state.withColumn("volume", volume), neighbours, by=["trial"])
        .groupBy("trial", "id", "label")
        .agg(
            F.expr("coalesce(sum(weight), 0) AS pull"),
            F.expr("max(volume) AS volume"),
            F.expr("max(if(moved, NULL, degree)) AS own_degree"),
        )
        .withColumn(
            "degree", F.max("own_degree").over(Window.partitionBy("trial", "id"))
        )
    )
    is_current_community = F.isnotnull("own_degree")
    can_move = F.xxhash64("trial", "id", F.lit(salt)) < 0
    gain = F.expr(
        f"pull - degree / {total_degree}D * (volume - coalesce(own_degree, 0))"
    )
    return (
        candidates.filter(is_current_community | can_move)
        .groupBy("trial", "id", "degree")
        .agg(
            F.max_by("label", F.struct(gain, is_current_community, "label")).alias(
                "label"
            )
        )
    )


def _aggregate_communities(links: DataFrame, members: DataFrame) -> DataFrame:
    labels = members.select("trial", "id", "label")
    return (
        links.join(labels.toDF("trial", "src", "src_label"), ["trial", "src"])
        .join(labels.toDF("trial", "dst", "dst_label"), ["trial", "dst"])
        .groupBy(
            "trial", F.col("src_label").alias("src"), F.col("dst_label").alias("dst")
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _select_best_trial(
    members: DataFrame, community_links: DataFrame, total_degree: float
) -> _CommunityAssignment:
    """Select the trial with the highest modularity, computed from the community-level links."""
    internal_fraction = F.expr("sum(if(src = dst, weight, 0))") / total_degree
    expected_fraction = F.pow(F.sum("weight") / total_degree, 2)
    best_trial = (
        community_links.groupBy("trial", "src")
        .agg((internal_fraction - expected_fraction).alias("modularity"))
        .groupBy("trial")
        .agg(F.round(F.sum("modularity"), 10).alias("modularity"))
        .orderBy(F.desc("modularity"), "trial")
        .first()
    )
    return _CommunityAssignment(
        best_trial.modularity, members.filter(F.col("trial") == best_trial.trial)
    )
