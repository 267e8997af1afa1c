"""A directed multigraph represented as vertex and edge DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.columns import all_not_null

Condition = Column | str


@dataclass(frozen=True)
class Graph:
    """A property graph of ``vertices`` with an ``id`` and ``edges`` with ``src`` and ``dst``.

    Both are plain DataFrames that may have extra attribute columns and can be queried directly.
    Vertex ids need not be unique. The algorithms ignore null ids and edges with an endpoint that
    is missing from ``vertices``.
    """

    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self) -> None:
        if "id" not in self.vertices.columns or not {"src", "dst"} <= set(
            self.edges.columns
        ):
            raise ValueError(
                "vertices need an id column, and edges src and dst columns"
            )

    def where_edges(self, condition: Condition | None) -> Graph:
        """Return the graph with its edges filtered by ``condition``, a Column or SQL expression."""
        return (
            self
            if condition is None
            else replace(self, edges=self.edges.filter(condition))
        )

    def vertex_ids(self, condition: Condition = "true") -> DataFrame:
        """Return the distinct non-null ids of the vertices that match ``condition``."""
        return (
            self.vertices.filter(condition)
            .select("id")
            .filter(all_not_null("id"))
            .distinct()
        )

    def links(self, weight: str | None = None) -> DataFrame:
        """Aggregate parallel edges into one row, weighted by their count or sum of ``weight``."""
        total_weight = F.sum(weight) if weight else F.count("*")
        ids = self.vertex_ids()
        return (
            self.edges.groupBy("src", "dst")
            .agg(total_weight.alias("weight"))
            .join(ids.toDF("dst"), "dst")
            .join(ids.toDF("src"), "src")
        )


def get_endpoints(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct link endpoints as ``id``, per group of ``by`` columns."""
    return links.select(*by, F.explode(F.array("src", "dst")).alias("id")).distinct()


def reverse_links(links: DataFrame) -> DataFrame:
    """Reverse the direction of each link by swapping ``src`` and ``dst``."""
    return links.withColumns({"src": F.col("dst"), "dst": F.col("src")})
