"""The Pregel-style message-passing join shared by all iterative graph algorithms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def send_messages(
    state: DataFrame, links: DataFrame, *, active: str = "true", by: Sequence[str] = ()
) -> DataFrame:
    """Return all ``state`` rows plus a message for each outgoing link of each ``active`` row.

    A message is a copy of the sender's row with ``moved`` set to true, ``id`` set to the receiving
    vertex and the link's columns added. The ``by`` columns must exist on both sides and are extra
    join keys that isolate independent graphs.

    Aggregating the result by vertex completes one superstep. A superstep reads ``state`` only once,
    so several can be chained between checkpoints without doubling the query plan each time, and
    messages to a hub are combined map-side before the shuffle.
    """
    exploded = state.selectExpr(
        "*", f"explode(if({active}, array(false, true), array(false))) moved"
    )
    link_keys = {key: f"link_{key}" for key in by}
    key_conditions = [f"{key} <=> {link_key}" for key, link_key in link_keys.items()]
    join_condition = F.expr(" AND ".join(["moved", "id = src", *key_conditions]))
    return (
        exploded.join(
            links.withColumnsRenamed(link_keys) if by else links, join_condition, "left"
        )
        .filter("NOT moved OR dst IS NOT NULL")
        .withColumn("id", F.expr("coalesce(dst, id)"))
    )
