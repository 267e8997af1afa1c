"""Delay report job: nine analyses and six charts covering flights from all years."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skylag.delays import standard
from skylag.delays.study import DelayCube
from skylag.jobs.inputs import CsvInputs
from skylag.jobs.panels import Panel, build_report_table
from skylag.sources.sinks import Publisher


def run_delay_report(
    spark: SparkSession, inputs: CsvInputs, publisher: Publisher
) -> DataFrame:
    """Publish the nine analyses and the ``delay_report`` table, and return that table.

    The flight files are scanned once and pre-aggregated into a cube shared by all analyses.
    """
    publisher.require_room_for("delay_report")
    tables = inputs.read(spark)
    cube = DelayCube.of(tables.flights, tables.carriers).condensed()
    queries = {
        "sfo_monthly_arrival_delay": standard.sfo_monthly_arrival_delay,
        "sfo_monthly_departure_delay": standard.sfo_monthly_departure_delay,
        "ord_monthly_departure_delay": standard.ord_monthly_departure_delay,
        "sfo_weekday_arrival_delay": standard.sfo_weekday_arrival_delay,
        "carrier_arrival_delay": standard.carrier_arrival_delay,
        "sfo_carrier_ranking": standard.sfo_carrier_ranking,
        "east_coast_departure_delay": standard.east_coast_departure_delay,
        "east_coast_arrival_delay": standard.east_coast_arrival_delay,
        "carrier_city_pair_delay": partial(
            standard.carrier_city_pair_delay, airports=tables.airports
        ),
    }
    analyses = publisher.publish_all(
        {name: partial(query, cube) for name, query in queries.items()}
    )
    return publisher.publish(
        "delay_report", build_report_table(_build_panels(analyses))
    )


def _build_panels(analyses: Mapping[str, DataFrame]) -> list[Panel]:
    return [
        Panel(
            "Late arrivals on the east coast, by month",
            analyses["east_coast_arrival_delay"],
            category="month_name",
            value="average_arr_delay",
            order_by="month",
        ),
        Panel(
            "Late departures for the east coast, by month",
            analyses["east_coast_departure_delay"],
            category="month_name",
            value="average_dep_delay",
            order_by="month",
        ),
        Panel(
            "Arrival delay at SFO after a late departure, by carrier",
            analyses["sfo_carrier_ranking"],
            category="uniquecarrier",
            value="average_arrival_delay",
            order_by="average_arrival_delay",
        ),
        Panel(
            "Late arrivals at all airports, by carrier",
            analyses["carrier_arrival_delay"],
            category="uniquecarrier",
            value="average_arrival_delay",
        ),
        Panel(
            "Late arrivals at SFO, by weekday",
            analyses["sfo_weekday_arrival_delay"],
            category="week_day",
            value="avg_arrival_delay",
            order_by="dayofweek",
        ),
        Panel(
            "Late departures for ORD, by month",
            analyses["ord_monthly_departure_delay"],
            category="month_name",
            value="avg_dep_delay",
            order_by="month",
        ),
    ]
