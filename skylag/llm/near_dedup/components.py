"""Connected components over an edge list that may be as large as the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.corpus import compacted
from skylag.operators.skew import skew_safe_left_join
from skylag.plans.lineage import Checkpoint


def find_roots(edges: DataFrame) -> Checkpoint:
    """Map each ``node`` to its component's minimum node (``root``), given ``high``-``low`` edges.

    Roots have no row of their own. Each iteration points every node at its minimum neighbour and
    rewrites each edge using the parents of its endpoints. This halves path lengths, so the number
    of iterations is logarithmic in a component's diameter.
    """
    while True:
        parents = compacted(
            edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
        )
        with_parents = _follow_pointers(
            _follow_pointers(edges, parents, "high", "low"), parents, "low", "high"
        )
        relabelled = compacted(
            with_parents.selectExpr(
                "high",
                "least(high_root, low_root) AS low",
                "greatest(high_root, low_root) AS between",
            ),
            settled=F.expr("count_if(low != between) = 0"),
        )
        edges = (
            relabelled.frame.selectExpr("explode(array(high, between)) AS high", "low")
            .filter("high != low")
            .distinct()
        )
        if relabelled.metrics["settled"]:
            return parents


def with_root(df: DataFrame, roots: Checkpoint) -> DataFrame:
    """Add the ``root`` of each row's ``node``. Assumes ``df`` is not skewed on ``node``."""
    joined = df.join(roots.join_side, "node", "left")
    return joined.withColumn("root", F.coalesce("root", "node"))


def _follow_pointers(
    edges: DataFrame, parents: Checkpoint, endpoint: str, other_endpoint: str
) -> DataFrame:
    """Add the parent of ``endpoint``, defaulting to the endpoint itself.

    Uses a skew-safe join because a single node may have a large share of all edges.
    """
    root_col = f"{endpoint}_root"
    joined = skew_safe_left_join(
        edges,
        parents.subset(parents.frame.toDF(endpoint, root_col)),
        [endpoint],
        other_endpoint,
    )
    return joined.withColumn(root_col, F.coalesce(root_col, endpoint))
