"""Temporary views over the input tables and delayed flights for ad hoc SQL."""

from pyspark.sql import DataFrame

from skylag.functions.calendar import month_label, weekday_label
from skylag.operators.filters import filter_delayed
from skylag.operators.lookups import with_carrier
from skylag.sources.tables import FlightTables


def register_views(tables: FlightTables) -> None:
    """Register ``flights``, ``carriers``, ``airports``, ``late_arrivals`` and ``late_departures``.

    The last two views have one row per delayed flight and matching carrier row, and add
    ``airline_name``, ``month_name`` and ``week_day`` to the flight columns.
    """
    enriched_df = with_carrier(tables.flights, tables.carriers).withColumns(
        {"month_name": month_label(), "week_day": weekday_label()}
    )
    views = {
        "flights": tables.flights,
        "carriers": tables.carriers,
        "airports": tables.airports,
        "late_arrivals": filter_delayed(enriched_df, "arrdelay"),
        "late_departures": filter_delayed(enriched_df, "depdelay"),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def run_sql(tables: FlightTables, query: str) -> DataFrame:
    """Run a Spark SQL query against the views created by ``register_views``."""
    register_views(tables)
    return tables.flights.sparkSession.sql(query)
