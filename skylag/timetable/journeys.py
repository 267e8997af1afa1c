"""Earliest-arrival search over scheduled multi-leg journeys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.plans.lineage import checkpoint, materialize
from skylag.timetable.legs import scheduled_legs


def earliest_arrivals(
    flights: DataFrame, origin: str, *, max_legs: int = 3, min_connection: int = 45
) -> DataFrame:
    """Return the earliest arrival from ``origin`` per date and airport, and the fewest legs needed.

    All legs of a journey depart on the same date, each at least ``min_connection`` minutes after
    the previous leg arrives. Journeys are never enumerated: the earliest arrival at an airport can
    make every connection that a later one can, so each iteration keeps one row per date and airport.
    Likewise, only the fastest flight per route and departure minute is kept.
    """
    if max_legs < 1:
        raise ValueError("a journey has at least one leg")
    fastest_legs = (
        scheduled_legs(flights.filter(F.col("dest") != origin))
        .groupBy("flight_date", "origin", "dest", "leaves")
        .agg(F.min("lands").alias("lands"))
    )
    timetable = materialize(fastest_legs, "timetable")
    frontier = checkpoint(
        _aggregate_earliest_arrivals(
            timetable.filter(F.col("origin") == origin), legs=1
        )
    )
    arrivals = frontier.frame
    for leg_count in range(2, max_legs + 1):
        layovers = frontier.join_side.selectExpr(
            "flight_date", "airport AS origin", "arrival_minute"
        )
        onward_legs = timetable.join(layovers, ["flight_date", "origin"])
        feasible_legs = onward_legs.filter(
            F.col("leaves") >= F.col("arrival_minute") + min_connection
        )
        frontier = checkpoint(_aggregate_earliest_arrivals(feasible_legs, leg_count))
        arrivals = arrivals.union(frontier.frame)
    best_arrival = F.min(F.struct("arrival_minute", "legs")).alias("best")
    earliest = arrivals.groupBy("flight_date", "airport").agg(best_arrival)
    return earliest.select("flight_date", "airport", "best.*")


def _aggregate_earliest_arrivals(last_legs: DataFrame, legs: int) -> DataFrame:
    return last_legs.groupBy("flight_date", F.col("dest").alias("airport")).agg(
        F.min("lands").alias("arrival_minute"), F.lit(legs).alias("legs")
    )
