"""Named queries that run the network analyses on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from skylag.graph.betweenness import compute_betweenness
from skylag.graph.communities import detect_communities
from skylag.graph.components import connected_components
from skylag.graph.cores import compute_cohesion_metrics
from skylag.graph.pagerank import personalized_pagerank
from skylag.network import connections, graphs, ranks, standard, structure
from skylag.network.connections import ServiceNetwork
from skylag.presets import FOCUS_AIRPORT, MAIN_HUB, STUDY_YEAR
from skylag.sources.tables import FlightTables, load_airports, load_flights


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph vertices: distinct airports with their name, state and city."""
    return graphs.airport_vertices(
        load_airports(spark, data_dir), ["airport", "state", "city"]
    )


def graph_flight_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2008 flights as edges, with airline name and destination city and state."""
    service_cols = [
        "src",
        "dst",
        "dst_city",
        "dst_state",
        "uniquecarrier",
        "airline_name",
        "flightnum",
    ]
    edges = graphs.flight_edges(_load_study_year_tables(spark, data_dir))
    return edges.select(
        *service_cols, "month", "dayofmonth", "dayofweek", "arrdelay", "depdelay"
    )


def graph_service_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2008 service edges used in itinerary searches."""
    return graphs.service_edges(_load_study_year_tables(spark, data_dir))


def graph_edge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate 2008 late arrivals by origin and destination state, excluding arrivals at SJC."""
    tables = _load_study_year_tables(spark, data_dir)
    return graphs.aggregate_delays_by_attribute(
        tables, "state", "arrdelay > 0 AND dst != 'SJC'"
    )


def sfo_most_delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes from SFO by mean delay of late arrivals in 2008."""
    return standard.sfo_most_delayed_routes(_load_study_year_tables(spark, data_dir))


def connections_ord_rno(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest 2008 itineraries from ORD to RNO."""
    return standard.connections_ord_rno(
        ServiceNetwork.of(_load_study_year_tables(spark, data_dir))
    )


def connections_rno_stl_avoid_sjc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest 2008 itineraries from RNO to STL that avoid SJC."""
    return standard.connections_rno_stl_avoid_sjc(
        ServiceNetwork.of(_load_study_year_tables(spark, data_dir))
    )


def itinerary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both standard searches for 2008, returning full airport and service records."""
    return standard.itinerary_records(
        ServiceNetwork.of(_load_study_year_tables(spark, data_dir))
    )


def graph_bfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest 2008 routes from state XN to state XS."""
    tables = _load_study_year_tables(spark, data_dir)
    return connections.find_shortest_routes(
        tables, "state = 'XN'", "state = 'XS'", max_legs=10
    )


def routes_around_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest 2008 routes from state XN to state XS that do not land at ORD."""
    return connections.find_shortest_routes(
        _load_study_year_tables(spark, data_dir),
        "state = 'XN'",
        "state = 'XS'",
        max_legs=10,
        using=f"dst != '{MAIN_HUB}'",
    )


def least_delay_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the route with the lowest expected delay from RNO to each airport in 2008."""
    return connections.find_least_delay_routes(
        _load_study_year_tables(spark, data_dir), "RNO", max_legs=10
    )


def most_connected_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty airports by PageRank in January and February 2008."""
    return standard.most_connected_airports(_load_study_year_tables(spark, data_dir))


def graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank across all years."""
    return ranks.compute_airport_pagerank(
        FlightTables.load(spark, data_dir), reset=0.15, iterations=5
    )


def monthly_airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank separately for each month."""
    return ranks.compute_monthly_pagerank(FlightTables.load(spark, data_dir))


def personal_airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank for 2008 with SFO as the source."""
    return personalized_pagerank(
        graphs.route_links(_load_study_year_tables(spark, data_dir)), FOCUS_AIRPORT
    )


def airport_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each airport's flights, neighbours and carriers in 2008."""
    return structure.airport_degrees(_load_study_year_tables(spark, data_dir))


def all_pairs_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs hop distances between airports in 2008."""
    return structure.all_pairs_hops(
        _load_study_year_tables(spark, data_dir), max_legs=10
    )


def single_carrier_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the airports reachable from ORD on each carrier's own routes in 2008."""
    return structure.single_carrier_reach(
        _load_study_year_tables(spark, data_dir), MAIN_HUB, max_legs=10
    )


def hub_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of closing ORD on each airport in the 2008 network."""
    return structure.closure_impact(_load_study_year_tables(spark, data_dir), MAIN_HUB)


def one_stop_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the one-stop alternatives to each 2008 route."""
    return structure.one_stop_alternatives(_load_study_year_tables(spark, data_dir))


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly and strongly connected components of the 2008 network."""
    return connected_components(
        structure.route_graph(_load_study_year_tables(spark, data_dir))
    )


def network_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohesion metrics that distinguish the 2008 network's core from its periphery."""
    return compute_cohesion_metrics(
        structure.route_graph(_load_study_year_tables(spark, data_dir))
    )


def airport_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's betweenness centrality in 2008."""
    return compute_betweenness(
        graphs.route_links(_load_study_year_tables(spark, data_dir))
    )


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of airports with more mutual flights in 2008 than expected by chance."""
    communities = detect_communities(
        graphs.route_links(_load_study_year_tables(spark, data_dir))
    )
    return communities.withColumnRenamed("degree", "flights")


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's opened and dropped routes by year."""
    return structure.route_changes(load_flights(spark, data_dir))


def _load_study_year_tables(spark: SparkSession, data_dir: str) -> FlightTables:
    return FlightTables.load(spark, data_dir).for_year(STUDY_YEAR)
