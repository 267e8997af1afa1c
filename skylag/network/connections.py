"""Shortest-path searches between airports.

An itinerary here is a sequence of services without dates or times, so it describes network
connectivity and is not a bookable trip. See ``skylag.timetable`` for schedule-aware connections.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skylag.graph.distances import find_weighted_shortest_paths
from skylag.graph.model import Condition, Graph
from skylag.graph.shortest_paths import ShortestPaths, shortest_paths
from skylag.network.graphs import airport_vertices, carrier_routes, service_graph
from skylag.plans.lineage import materialize
from skylag.sources.tables import FlightTables

_LEG_SEPARATOR = ">"


@dataclass(frozen=True)
class ServiceNetwork:
    """A graph of numbered services that can be reused across searches."""

    graph: Graph

    @classmethod
    def of(cls, tables: FlightTables) -> ServiceNetwork:
        """Build the network, materializing the distinct services so flights are scanned once."""
        graph = service_graph(tables)
        return cls(replace(graph, edges=materialize(graph.edges, "services")))

    def itineraries(
        self,
        origin: str,
        destination: str,
        *,
        max_legs: int = 10,
        using: Condition | None = None,
    ) -> DataFrame:
        """Return all itineraries with the fewest legs, as ``hops``, ``route`` and ``services``.

        Example row: ``2, ORD>SFO>RNO, AA:1>BB:5``. ``using`` is an edge filter that each service
        must satisfy, such as ``"dst != 'SJC'"``.
        """
        result = self._search(origin, destination, max_legs, using)
        leg_labels = [
            F.expr(f"concat_ws('', e{leg}.uniquecarrier, ':', e{leg}.flightnum)")
            for leg in range(result.hops)
        ]
        return result.edge_chains().select(
            F.lit(result.hops).alias("hops"),
            F.array_join("stops", _LEG_SEPARATOR).alias("route"),
            F.concat_ws(_LEG_SEPARATOR, *leg_labels).alias("services"),
        )

    def itinerary_records(
        self,
        origin: str,
        destination: str,
        *,
        max_legs: int = 10,
        using: Condition | None = None,
    ) -> DataFrame:
        """Return itineraries as alternating airport/service structs: ``from, e0, v1, ..., to``."""
        return self._search(origin, destination, max_legs, using).paths()

    def itinerary_lists(
        self,
        origin: str,
        destination: str,
        *,
        max_legs: int = 10,
        using: Condition | None = None,
    ) -> DataFrame:
        """Return itineraries of any length in a fixed schema: ``hops``, ``stops`` and ``legs``."""
        records = self.itinerary_records(
            origin, destination, max_legs=max_legs, using=using
        )
        stop_cols = records.columns[::2]
        leg_cols = records.columns[1:-1:2]
        return records.select(
            F.lit(len(leg_cols)).alias("hops"),
            F.array(*stop_cols).alias("stops"),
            F.array(*leg_cols).cast(ArrayType(self.graph.edges.schema)).alias("legs"),
        )

    def _search(
        self, origin: str, destination: str, max_legs: int, using: Condition | None
    ) -> ShortestPaths:
        source = F.col("id") == origin
        target = F.col("id") == destination
        return shortest_paths(
            self.graph, source, target, max_hops=max_legs, edge_filter=using
        )


def find_shortest_routes(
    tables: FlightTables,
    source: Condition,
    target: Condition,
    *,
    max_legs: int = 10,
    using: Condition | None = None,
) -> DataFrame:
    """Find the routes with the fewest legs between two sets of airports, with itinerary counts.

    ``source`` and ``target`` may reference ``id``, ``airport``, ``city`` and ``state``, as in
    ``"state = 'CA'"``. ``using`` is an edge filter that each service must satisfy.
    """
    vertices = airport_vertices(tables.airports, ["airport", "city", "state"])
    graph = replace(service_graph(tables), vertices=vertices)
    result = shortest_paths(graph, source, target, max_hops=max_legs, edge_filter=using)
    return result.routes().select(
        F.lit(result.hops).alias("hops"),
        F.array_join("stops", _LEG_SEPARATOR).alias("route"),
        F.col("paths").alias("itineraries"),
    )


def find_least_delay_routes(
    tables: FlightTables, origin: str, max_legs: int = 10
) -> DataFrame:
    """Find the ``route`` with the lowest ``expected_delay`` from ``origin`` to each airport.

    Each leg is weighted by the mean arrival delay of its flights, with early arrivals clamped to 0.
    """
    weighted_edges = (
        carrier_routes(tables)
        .filter("arrivals > 0")
        .groupBy("src", "dst")
        .agg(F.expr("sum(late_minutes) / sum(arrivals) AS weight"))
    )
    return (
        find_weighted_shortest_paths(weighted_edges, origin, max_legs)
        .filter(F.col("id") != origin)
        .select(
            F.col("id").alias("airport"),
            F.col("cost").alias("expected_delay"),
            F.array_join("stops", _LEG_SEPARATOR).alias("route"),
        )
    )
