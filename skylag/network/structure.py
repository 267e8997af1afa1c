"""Route network topology and its resilience to route or hub closures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.functions.columns import all_not_null
from skylag.graph.detours import find_detours
from skylag.graph.distances import compute_all_pairs_distances, compute_hop_distances
from skylag.graph.model import Graph
from skylag.network.graphs import airport_vertices, carrier_routes, route_links
from skylag.plans.lineage import checkpoint
from skylag.sources.tables import FlightTables


def route_graph(tables: FlightTables) -> Graph:
    """Build a graph of all airports in the lookup, with one edge per carrier and route."""
    return Graph(airport_vertices(tables.airports), carrier_routes(tables))


def airport_degrees(tables: FlightTables) -> DataFrame:
    """Count each airport's flights, neighbours and carriers; isolated airports get zeros."""
    graph = route_graph(tables)
    endpoints = graph.edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (id, neighbour, outbound)",
        "uniquecarrier",
        "flights",
    )
    degrees = endpoints.groupBy("id").agg(
        F.expr("sum(if(outbound, flights, 0)) AS departures"),
        F.expr("sum(if(outbound, 0, flights)) AS arrivals"),
        F.expr("count(DISTINCT if(outbound, neighbour, NULL)) AS destinations"),
        F.expr("count(DISTINCT if(outbound, NULL, neighbour)) AS origins"),
        F.expr("count(DISTINCT uniquecarrier) AS carriers"),
    )
    return graph.vertex_ids().join(degrees, "id", "left").fillna(0)


def all_pairs_hops(tables: FlightTables, max_legs: int = 10) -> DataFrame:
    """Compute the hop distance and shortest-path count (``routings``) for each reachable pair."""
    distances = compute_all_pairs_distances(
        checkpoint(route_links(tables)), max_hops=max_legs, count_type="bigint"
    )
    non_self_pairs = distances.frame.filter("hops > 0")
    return non_self_pairs.selectExpr(
        "source AS src", "id AS dst", "hops", "paths AS routings"
    )


def single_carrier_reach(
    tables: FlightTables, origin: str, max_legs: int = 10
) -> DataFrame:
    """Compute hop distances from ``origin`` per carrier, alongside the full-network distance."""
    # A null carrier represents the full network, so it is searched in the same traversal.
    carrier_or_null = F.explode(F.array("uniquecarrier", F.lit(None))).alias(
        "uniquecarrier"
    )
    edges = checkpoint(
        carrier_routes(tables).select(carrier_or_null, "src", "dst").distinct()
    )
    sources = edges.frame.filter(F.col("src") == origin).selectExpr(
        "uniquecarrier", "src AS id"
    )
    distances = compute_hop_distances(
        edges, sources, by=["uniquecarrier"], max_hops=max_legs
    )
    return (
        distances.frame.filter("hops > 0")
        .withColumn("any_carrier_hops", F.min("hops").over(Window.partitionBy("id")))
        .filter(all_not_null("uniquecarrier"))
        .selectExpr("uniquecarrier", "id AS airport", "hops", "any_carrier_hops")
    )


def closure_impact(tables: FlightTables, hub: str) -> DataFrame:
    """Count, per airport, destinations that are unreachable or need more hops without ``hub``."""
    is_hub_edge = (F.col("src") == hub) | (F.col("dst") == hub)
    scenarios = route_links(tables).selectExpr(
        "explode(array(false, true)) closed", "src", "dst"
    )
    edges = checkpoint(scenarios.filter(~(F.col("closed") & is_hub_edge)))
    return (
        compute_all_pairs_distances(edges, by=["closed"])
        .frame.filter((F.col("source") != hub) & (F.col("id") != hub))
        .groupBy("source", "id")
        .agg(
            F.expr("min(if(closed, NULL, hops)) AS hops_before"),
            F.expr("min(if(closed, hops, NULL)) AS hops_after"),
        )
        .groupBy("source")
        .agg(
            F.expr("count_if(hops_before > 0) AS reachable"),
            F.expr("count_if(hops_before > 0 AND hops_after IS NULL) AS cut_off"),
            F.expr("count_if(hops_after > hops_before) AS lengthened"),
            F.expr("coalesce(sum(hops_after - hops_before), 0) AS extra_hops"),
        )
        .withColumnRenamed("source", "id")
    )


def one_stop_alternatives(tables: FlightTables) -> DataFrame:
    """Count the one-stop detours for each route and select the one with the highest capacity.

    A detour's capacity is the minimum flight count of its two legs.
    """
    edges = checkpoint(route_links(tables))
    detour_stats = (
        find_detours(edges)
        .withColumn("capacity", F.least("first_weight", "second_weight"))
        .groupBy("src", "dst")
        .agg(
            F.expr("count(*) AS alternatives"),
            F.expr("min_by(stop, struct(-capacity, stop)) AS best_stop"),
            F.expr("max(capacity) AS best_capacity"),
        )
    )
    routes = edges.frame.withColumnRenamed("weight", "flights")
    return routes.join(detour_stats, ["src", "dst"], "left").fillna(0, ["alternatives"])


def route_changes(flights: DataFrame) -> DataFrame:
    """Find the routes each carrier ``opened`` or ``dropped`` year over year.

    A year is compared only if the data has flights in both that year and the previous one.
    """
    route_keys = ["uniquecarrier", "origin", "dest"]
    yearly_routes = checkpoint(
        flights.filter(all_not_null("year", *route_keys))
        .groupBy(F.col("year").cast("bigint").alias("flown_in"), *route_keys)
        .agg(F.count("*").alias("flights"))
    ).frame
    comparable_years = yearly_routes.selectExpr("flown_in AS year").intersect(
        yearly_routes.selectExpr("flown_in + 1")
    )
    route_window = Window.partitionBy(*route_keys).orderBy("flown_in")
    return (
        yearly_routes.withColumns(
            {
                "earlier": F.lag("flown_in").over(route_window),
                "later": F.lead("flown_in").over(route_window),
            }
        )
        .selectExpr(
            *route_keys,
            "flights",
            """stack(2, flown_in, 'opened', earlier <=> flown_in - 1,
                        flown_in + 1, 'dropped', later <=> flown_in + 1)
               AS (year, status, flown_in_both)""",
        )
        .filter("NOT flown_in_both")
        .join(comparable_years, "year", "left_semi")
        .select(F.col("year").cast("int"), *route_keys, "status", "flights")
    )
