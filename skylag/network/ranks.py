"""Rank airports by PageRank, with edges weighted by flight count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.calendar import is_valid_month
from skylag.functions.columns import all_not_null, ascending
from skylag.graph.pagerank import pagerank, pagerank_by
from skylag.network.graphs import (
    airport_vertices,
    flights_to_edges,
    flight_graph,
    filter_edges_by_lookups,
)
from skylag.operators.ranking import top_k
from skylag.sources.tables import FlightTables

# Floating-point summation order is non-deterministic, so round ranks before comparing them.
_RANK_DECIMALS = 6


def compute_airport_pagerank(
    tables: FlightTables, *, reset: float = 0.15, iterations: int = 5
) -> DataFrame:
    """Compute ``pagerank`` for every airport in the lookup; ranks sum to the number of airports."""
    return pagerank(
        flight_graph(tables), reset=reset, iterations=iterations, weight="flights"
    )


def top_airports_by_pagerank(
    tables: FlightTables, k: int = 20, *, reset: float = 0.15, iterations: int = 5
) -> DataFrame:
    """Return the top ``k`` airports by PageRank, with their ``city`` and ``position``."""
    ranks = compute_airport_pagerank(tables, reset=reset, iterations=iterations)
    order_by = [F.round("pagerank", _RANK_DECIMALS).desc(), *ascending("id", "city")]
    return top_k(airport_vertices(tables.airports).join(ranks, "id"), order_by, k)


def compute_monthly_pagerank(
    tables: FlightTables, *, reset: float = 0.15, iterations: int = 5
) -> DataFrame:
    """Compute ``pagerank`` per ``year`` and ``month`` over the airports with flights that month."""
    edge_keys = ["year", "month", "src", "dst"]
    carrier_counts = (
        flights_to_edges(tables.flights)
        .filter(all_not_null("year") & is_valid_month())
        .groupBy(*edge_keys, "uniquecarrier")
        .count()
    )
    edges = (
        filter_edges_by_lookups(carrier_counts, tables)
        .groupBy(*edge_keys)
        .agg(F.sum("count").alias("weight"))
    )
    return pagerank_by(edges, ["year", "month"], reset=reset, iterations=iterations)
