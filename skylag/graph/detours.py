"""Two-hop paths between directly linked vertices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.plans.lineage import Checkpoint


def find_detours(links: Checkpoint) -> DataFrame:
    """Return one row per two-hop path ``src -> stop -> dst`` whose endpoints are directly linked.

    ``first_weight`` and ``second_weight`` are the weights of the two hops. Joining inbound to
    outbound links would produce every pair of a hub's neighbours. Instead, each link takes its
    candidate stops from its lower-degree endpoint, which bounds the work for m links at O(m^1.5).
    """
    pairs = links.frame.select("src", "dst")
    with_degrees = pairs.join(
        pairs.groupBy("src").agg(F.count("*").alias("ways_out")), "src"
    ).join(pairs.groupBy("dst").agg(F.count("*").alias("ways_in")), "dst")
    first_hop = links.join_side.selectExpr(
        "src", "dst AS stop", "weight AS first_weight"
    )
    second_hop = links.join_side.selectExpr(
        "src AS stop", "dst", "weight AS second_weight"
    )
    from_src = (
        with_degrees.filter("ways_out <= ways_in")
        .join(first_hop, "src")
        .join(second_hop, ["stop", "dst"])
    )
    from_dst = (
        with_degrees.filter("ways_out > ways_in")
        .join(second_hop, "dst")
        .join(first_hop, ["src", "stop"])
    )
    detours = from_src.unionByName(from_dst)
    return detours.select("src", "dst", "stop", "first_weight", "second_weight")
