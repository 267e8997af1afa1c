"""Ground operations: runway queues and rebooking waits after cancellations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.calendar import epoch_minutes_to_day, epoch_minutes_to_timestamp
from skylag.functions.columns import all_not_null
from skylag.operators.running import add_running_aggregate
from skylag.plans.lineage import materialize
from skylag.timetable.legs import with_scheduled_departure

_ROUTE_KEY = ["origin", "dest"]


def departure_queues(flights: DataFrame) -> DataFrame:
    """Return the number of ``departures`` and their mean taxi time per origin and ``queue_length``.

    A departure's queue is the aircraft that left their gates before it and have yet to take off.
    It is computed as a running total of gate departures minus takeoffs, which avoids a self-join.
    """
    departed = flights.filter(
        all_not_null("origin") & ~F.col("cancelled").eqNullSafe(1)
    )
    events = with_scheduled_departure(departed, positive="taxiout").selectExpr(
        "origin",
        """stack(2, scheduled + depdelay, 1, 0, taxiout,
                    scheduled + depdelay + taxiout, 0, 1, 0)
           AS (minute, departures, takeoffs, taxi_minutes)""",
    )
    sums = [
        F.sum(name).alias(name) for name in ("departures", "takeoffs", "taxi_minutes")
    ]
    minute_totals = (
        events.filter(all_not_null("minute")).groupBy("origin", "minute").agg(*sums)
    )
    with_taxiing_count = add_running_aggregate(
        materialize(minute_totals, "runway-minutes"),
        "sum",
        F.expr("departures - takeoffs"),
        group=["origin"],
        band=epoch_minutes_to_day("minute"),
        order=["minute"],
        alias="taxiing",
    )
    return (
        with_taxiing_count.filter("departures > 0")
        .groupBy("origin", F.expr("taxiing - takeoffs AS queue_length"))
        .agg(
            F.expr("sum(departures) AS departures"),
            F.expr("sum(taxi_minutes) / sum(departures) AS mean_taxi_minutes"),
        )
    )


def find_rebookings(flights: DataFrame) -> DataFrame:
    """Match each cancelled flight to its route's first actual departure at or after its own time.

    Ties are broken by carrier, then by flight number. This is an as-of join: departure and
    cancellation minutes are scanned in descending order, backfilling the next departure.
    """
    scheduled_flights = with_scheduled_departure(
        flights.filter(all_not_null(*_ROUTE_KEY))
    )
    cancelled = scheduled_flights.filter("cancelled = 1")
    departures = (
        scheduled_flights.filter(
            "depdelay IS NOT NULL AND NOT (cancelled <=> 1 OR diverted <=> 1)"
        )
        .groupBy(*_ROUTE_KEY, F.expr("scheduled + depdelay AS minute"), "uniquecarrier")
        .agg(F.min("flightnum").alias("flightnum"))
        .selectExpr(
            *_ROUTE_KEY,
            "minute",
            "struct(minute, uniquecarrier IS NULL AS unknown, uniquecarrier, flightnum) AS flight",
        )
    )
    lookup_keys = cancelled.selectExpr(*_ROUTE_KEY, "scheduled AS minute").distinct()
    backfilled = add_running_aggregate(
        materialize(
            departures.unionByName(lookup_keys, allowMissingColumns=True),
            "route-minutes",
        ),
        "min",
        F.col("flight"),
        group=_ROUTE_KEY,
        band=-epoch_minutes_to_day("minute"),
        order=[F.desc("minute"), F.isnull("flight")],
        alias="next",
    )
    next_flights = backfilled.filter("flight IS NULL").selectExpr(
        *_ROUTE_KEY, "minute AS scheduled", "next"
    )
    return cancelled.join(next_flights, [*_ROUTE_KEY, "scheduled"]).select(
        epoch_minutes_to_timestamp("scheduled").alias("scheduled_at"),
        "uniquecarrier",
        "flightnum",
        *_ROUTE_KEY,
        F.expr("next.uniquecarrier AS next_carrier"),
        F.expr("next.flightnum AS next_flightnum"),
        F.expr("next.minute - scheduled AS wait_minutes"),
    )
