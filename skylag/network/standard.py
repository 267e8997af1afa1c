"""The four analyses in the standard network report. Each expects one year of flights."""

from functools import reduce

from pyspark.sql import DataFrame

from skylag.delays.routes import find_most_delayed_routes
from skylag.network.connections import ServiceNetwork
from skylag.network.ranks import top_airports_by_pagerank
from skylag.operators.filters import filter_before_month
from skylag.presets import FOCUS_AIRPORT
from skylag.sources.tables import FlightTables

_SEARCHES = {
    "ord_rno": {"origin": "ORD", "destination": "RNO", "max_legs": 3},
    "rno_stl_avoid_sjc": {
        "origin": "RNO",
        "destination": "STL",
        "max_legs": 10,
        "using": "dst != 'SJC'",
    },
}


def sfo_most_delayed_routes(tables: FlightTables) -> DataFrame:
    """Return the top ten routes from SFO by mean delay of late arrivals."""
    return find_most_delayed_routes(tables, FOCUS_AIRPORT, k=10)


def connections_ord_rno(services: ServiceNetwork) -> DataFrame:
    """Find all shortest itineraries from ORD to RNO, up to three legs."""
    return services.itineraries(**_SEARCHES["ord_rno"])


def connections_rno_stl_avoid_sjc(services: ServiceNetwork) -> DataFrame:
    """Find all shortest itineraries from RNO to STL that avoid SJC, up to ten legs."""
    return services.itineraries(**_SEARCHES["rno_stl_avoid_sjc"])


def itinerary_records(services: ServiceNetwork) -> DataFrame:
    """Union both searches as arrays of airport and service records, tagged by ``search_name``."""
    results = [
        services.itinerary_lists(**search_kwargs).selectExpr(
            f"'{name}' AS search_name", "*"
        )
        for name, search_kwargs in _SEARCHES.items()
    ]
    return reduce(DataFrame.union, results)


def most_connected_airports(tables: FlightTables) -> DataFrame:
    """Return the top twenty airports by PageRank in January and February."""
    return top_airports_by_pagerank(
        tables.with_flights(filter_before_month(tables.flights, 3)), k=20
    )
