"""Row-level extracts of late flights for drill-down and export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.calendar import month_label, weekday_label
from skylag.operators.aggregates import aggregate_totals
from skylag.operators.filters import filter_delayed
from skylag.operators.lookups import carrier_code_lookup, with_carrier, with_cities
from skylag.operators.ranking import descending_ranks, sort_with_salt
from skylag.plans.lineage import checkpoint
from skylag.schema import CORE_COLUMNS
from skylag.sources.sinks import Publisher
from skylag.sources.tables import FlightTables


def late_arrival_details(tables: FlightTables) -> DataFrame:
    """Return late arrivals enriched with calendar labels, airline name and both cities."""
    late_arrivals = filter_delayed(tables.flights, "arrdelay").select(
        *CORE_COLUMNS,
        month_label().alias("month_name"),
        weekday_label().alias("week_day")
    )
    return with_cities(with_carrier(late_arrivals, tables.carriers), tables.airports)


def rank_late_departures(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return late departures with ``delay_rank``, longest delay first. Ties share a rank.

    Ranks are computed from a histogram of the delays, so the flights need only one distributed
    sort and no window function.
    """
    late_departures = filter_delayed(flights, "depdelay").select(*CORE_COLUMNS)
    histogram = aggregate_totals(
        late_departures,
        ["depdelay"],
        {"flights": F.count("*")},
        [carrier_code_lookup(carriers)],
    )
    ranks = checkpoint(
        descending_ranks(
            checkpoint(histogram).frame, "depdelay", "flights", "delay_rank"
        )
    )
    ranked = with_carrier(late_departures, carriers).join(ranks.join_side, "depdelay")
    return sort_with_salt(
        ranked.select("delay_rank", *CORE_COLUMNS, "airline_name"), "delay_rank"
    )


def export_late_departures(
    flights: DataFrame, carriers: DataFrame, publisher: Publisher
) -> DataFrame:
    """Publish the output of ``rank_late_departures`` as part files globally sorted by rank.

    The rows are written once. Spark does not preserve file order on read, so the returned
    DataFrame lazily re-sorts the published data.
    """
    published = publisher.publish(
        "late_departures", rank_late_departures(flights, carriers)
    )
    return sort_with_salt(published, "delay_rank")
