"""Build graphs from flights, with edges per flight, numbered service or route.

Delayed and cancelled flights are included as edges like any other flight.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.graph.model import Condition, Graph
from skylag.operators.aggregates import aggregate_totals
from skylag.operators.lookups import (
    Lookup,
    airport_lookup,
    carrier_code_lookup,
    carrier_name_lookup,
)
from skylag.sources.tables import FlightTables


def airport_vertices(
    airports: DataFrame, attributes: Sequence[str] = ("city",)
) -> DataFrame:
    """Return distinct airports as ``id`` plus ``attributes``, including those with no flights."""
    return airports.select(F.col("iata").alias("id"), *attributes).distinct()


def flights_to_edges(flights: DataFrame) -> DataFrame:
    """Rename ``origin`` and ``dest`` to ``src`` and ``dst``."""
    return flights.withColumnsRenamed({"origin": "src", "dest": "dst"})


def flight_edges(tables: FlightTables) -> DataFrame:
    """Return flights as edges, inner-joined to the carrier and destination airport lookups.

    Adds ``airline_name``, ``dst_city`` and ``dst_state`` to the flight columns. Duplicate lookup
    keys produce duplicate edges. The origin is not looked up.
    """
    edges = flights_to_edges(tables.flights)
    for lookup in _edge_lookups(tables):
        edges = lookup.attach(edges)
    return edges


def service_edges(tables: FlightTables) -> DataFrame:
    """Return one edge per route, carrier and flight number, for known carriers and destinations."""
    services = flights_to_edges(tables.flights).select(
        "src", "dst", "flightnum", "uniquecarrier"
    )
    return filter_edges_by_lookups(services.distinct(), tables, ends=["dst"])


def flight_graph(tables: FlightTables) -> Graph:
    """Build the ``flight_edges`` graph, aggregating parallel edges into a ``flights`` count."""
    lookups = [
        carrier_code_lookup(tables.carriers),
        airport_lookup(tables.airports, "dst"),
    ]
    edges = aggregate_totals(
        flights_to_edges(tables.flights),
        ["src", "dst"],
        {"flights": F.count("*")},
        lookups,
    )
    return Graph(airport_vertices(tables.airports), edges)


def service_graph(tables: FlightTables) -> Graph:
    """Build the graph of airports connected by ``service_edges``."""
    return Graph(airport_vertices(tables.airports), service_edges(tables))


def carrier_routes(tables: FlightTables) -> DataFrame:
    """Count ``flights`` per carrier and directed route, excluding self-loops and unknown codes.

    ``arrivals`` counts flights with a non-null arrival delay, and ``late_minutes`` sums the
    positive delays. Duplicate lookup rows do not inflate the totals.
    """
    totals = (
        flights_to_edges(tables.flights)
        .filter("src != dst")
        .groupBy("src", "dst", "uniquecarrier")
        .agg(
            F.expr("count(*) AS flights"),
            F.expr("count(arrdelay) AS arrivals"),
            F.expr("sum(greatest(arrdelay, 0)) AS late_minutes"),
        )
    )
    return filter_edges_by_lookups(totals, tables)


def route_links(tables: FlightTables) -> DataFrame:
    """Aggregate ``carrier_routes`` across carriers, using the flight count as edge ``weight``."""
    return (
        carrier_routes(tables)
        .groupBy("src", "dst")
        .agg(F.sum("flights").alias("weight"))
    )


def filter_edges_by_lookups(
    edges: DataFrame, tables: FlightTables, ends: Sequence[str] = ("src", "dst")
) -> DataFrame:
    """Keep edges whose carrier and endpoint columns (``ends``) match the lookup tables."""
    edges = carrier_code_lookup(tables.carriers).keep_known(edges)
    for endpoint in ends:
        edges = airport_lookup(tables.airports, endpoint).keep_known(edges)
    return edges


def aggregate_delays_by_attribute(
    tables: FlightTables, attribute: str, condition: Condition
) -> DataFrame:
    """Count ``flight_edges`` matching ``condition``, grouped by each endpoint's ``attribute``.

    Also computes the mean arrival delay. Edges whose origin is not in the airport lookup are
    dropped.
    """
    edges = flights_to_edges(tables.flights).withColumn("copies", F.lit(1))
    for lookup in _edge_lookups(tables):
        edges = lookup.scale(edges, ["copies"])
    graph = Graph(airport_vertices(tables.airports, [attribute]), edges).where_edges(
        condition
    )
    keys = [f"src_{attribute}", f"dst_{attribute}"]
    endpoint_lookups = [
        Lookup(end, graph.vertices.toDF(end, key))
        for end, key in zip(("src", "dst"), keys)
    ]
    agg_exprs = {
        "edges": F.sum("copies"),
        "arrivals": F.expr("sum(if(arrdelay IS NULL, 0, copies))"),
        "minutes": F.expr("sum(arrdelay * copies)"),
    }
    totals = aggregate_totals(graph.edges, keys, agg_exprs, endpoint_lookups)
    mean_delay = F.try_divide("minutes", "arrivals").alias("average_arrival_delay")
    return totals.select(*keys, "edges", mean_delay)


def _edge_lookups(tables: FlightTables) -> list[Lookup]:
    return [
        carrier_name_lookup(tables.carriers),
        airport_lookup(tables.airports, "dst", "city", "state"),
    ]
