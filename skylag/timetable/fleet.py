"""Fleet job: per-aircraft leg history, utilization and turnaround times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.calendar import epoch_minutes_to_day, epoch_minutes_to_timestamp
from skylag.functions.columns import all_not_null
from skylag.operators.aggregates import lower_median
from skylag.operators.running import add_running_aggregate
from skylag.plans.lineage import materialize
from skylag.sources.sinks import Publisher
from skylag.timetable.legs import with_scheduled_departure

_LEG_ORDER = ["departure", "arrival", "origin", "dest"]


def run_fleet_report(flights: DataFrame, publisher: Publisher) -> DataFrame:
    """Publish ``fleet_legs`` and the derived ``fleet_report`` of utilization and turnarounds."""
    publisher.require_room_for("fleet_report")
    legs = publisher.publish("fleet_legs", fleet_legs(flights))
    utilization = legs.groupBy("tailnum").agg(
        F.expr("count(*) AS legs"),
        F.expr("sum(block_minutes) AS block_minutes"),
        F.expr("count_if(kind = 'turn') AS turns"),
        F.expr("count_if(kind = 'break') AS breaks"),
        F.expr("count_if(kind = 'clash') AS clashes"),
    )
    turnarounds = legs.filter("kind = 'turn'")
    medians = lower_median(
        turnarounds, ["tailnum"], "ground_minutes", "median_turn_minutes"
    )
    return publisher.publish(
        "fleet_report", utilization.join(medians, "tailnum", "left")
    )


def fleet_legs(flights: DataFrame) -> DataFrame:
    """Return each distinct flown leg with its ``kind`` and the preceding ``ground_minutes``.

    A leg is a ``clash`` if it departs before the aircraft's previous leg arrives. Otherwise it is a
    ``break`` if its origin differs from the previous destination, and a ``turn`` if they match.
    ``kind`` is null for an aircraft's first leg.
    """
    valid_flights = flights.filter(
        ~F.col("tailnum").isin("", "NA") & all_not_null("origin", "dest")
    )
    legs = with_scheduled_departure(
        valid_flights, positive="actualelapsedtime"
    ).selectExpr(
        "tailnum",
        "scheduled + depdelay AS departure",
        "departure + actualelapsedtime AS arrival",
        "origin",
        "dest",
    )
    with_previous_leg = add_running_aggregate(
        materialize(legs.filter(all_not_null("departure")).distinct(), "fleet-legs"),
        "max",
        F.struct(*_LEG_ORDER),
        group=["tailnum"],
        band=epoch_minutes_to_day("departure"),
        order=_LEG_ORDER,
        alias="previous",
    )
    return with_previous_leg.select(
        "tailnum",
        epoch_minutes_to_timestamp("departure").alias("departed_at"),
        "origin",
        "dest",
        F.expr("arrival - departure AS block_minutes"),
        F.expr("departure - previous.arrival AS ground_minutes"),
        F.expr("""CASE WHEN departure < previous.arrival THEN 'clash'
                    WHEN origin != previous.dest THEN 'break'
                    WHEN origin = previous.dest THEN 'turn' END AS kind"""),
    )
