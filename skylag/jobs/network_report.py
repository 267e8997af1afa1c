"""Network report job: four analyses and two charts covering one year's route network."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skylag.jobs.inputs import CsvInputs
from skylag.jobs.panels import Panel, build_report_table
from skylag.network import standard
from skylag.network.connections import ServiceNetwork
from skylag.plans.lineage import materialize
from skylag.sources.sinks import Publisher

_REQUIRED_COLUMNS = (
    "month",
    "uniquecarrier",
    "flightnum",
    "origin",
    "dest",
    "arrdelay",
)


def run_network_report(
    spark: SparkSession, inputs: CsvInputs, year: int, publisher: Publisher
) -> DataFrame:
    """Publish the four analyses and the ``network_report`` table, and return that table.

    Only the files for ``year`` are scanned, once. The required columns are materialized as a typed
    table shared by all analyses.
    """
    publisher.require_room_for("network_report")
    tables = inputs.read(spark, year)
    tables = tables.with_flights(
        materialize(tables.flights.select(*_REQUIRED_COLUMNS), "network-flights")
    )
    network = ServiceNetwork.of(tables)
    queries = {
        "sfo_most_delayed_routes": partial(standard.sfo_most_delayed_routes, tables),
        "connections_ord_rno": partial(standard.connections_ord_rno, network),
        "connections_rno_stl_avoid_sjc": partial(
            standard.connections_rno_stl_avoid_sjc, network
        ),
        "most_connected_airports": partial(standard.most_connected_airports, tables),
    }
    analyses = publisher.publish_all(queries)
    panels = [
        Panel(
            "Best-connected airports, by PageRank",
            analyses["most_connected_airports"],
            category="id",
            value="pagerank",
            order_by="position",
        ),
        Panel(
            "Late arrivals from SFO, by destination",
            analyses["sfo_most_delayed_routes"],
            category="dst",
            value="average_arrival_delay",
            order_by="position",
        ),
    ]
    return publisher.publish("network_report", build_report_table(panels))
