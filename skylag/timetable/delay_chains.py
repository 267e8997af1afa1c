"""Delay propagation across an aircraft's legs within a day.

A leg continues the previous leg if that leg arrived late at its origin and it also departed late.
A *run* is a sequence of such legs, aggregated into one row. A single leg is also a run, so the
same step that merges legs into runs also merges runs into longer ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skylag.functions.columns import all_not_null
from skylag.operators.filters import filter_valid_dates, filter_on_computed_columns
from skylag.operators.skew import find_skewed_keys
from skylag.plans.lineage import materialize
from skylag.plans.sizing import repartition_by_row_count

_AIRCRAFT_DAY_KEY = ["tailnum", "flight_date"]
_SLOT_KEY = [*_AIRCRAFT_DAY_KEY, "crsdeptime"]
_LEG_ORDER = [
    "crsdeptime",
    "first_origin",
    "last_dest",
    "first_depdelay",
    "first_arrdelay",
]
_CHAIN_COLUMNS = [
    "chain_no",
    "first_origin",
    "last_dest",
    "legs",
    "first_arrdelay",
    "knock_on_minutes",
]

# A run's position within its slot, in sort order: first, interior or last.
_HEAD, _MIDDLE, _TAIL = range(3)


def find_delay_chains(flights: DataFrame, *, crowded_rows: int = 100_000) -> DataFrame:
    """Return one row per maximal run of two or more legs, numbered per aircraft and date.

    ``knock_on_minutes`` sums the departure delays of all legs but the first. Legs are deduplicated.
    A real aircraft flies only a few legs a day, but placeholder tail numbers can cause heavy skew.
    An aircraft-day with roughly ``crowded_rows`` rows or more is therefore partitioned by departure
    time and merged afterwards, which gives the same result.
    """
    with_tailnum = flights.filter(~F.col("tailnum").isin("", "NA"))
    skewed_keys = find_skewed_keys(
        filter_valid_dates(with_tailnum), _AIRCRAFT_DAY_KEY, crowded_rows
    )
    legs = _prepare_legs(with_tailnum)
    row_count = flights.count()
    if not skewed_keys.row_count:
        return _find_chains_by_day(legs, row_count)
    regular_chains = _find_chains_by_day(
        legs.join(skewed_keys.join_side, _AIRCRAFT_DAY_KEY, "left_anti"), row_count
    )
    skewed_chains = _find_chains_by_slot(
        legs.join(skewed_keys.join_side, _AIRCRAFT_DAY_KEY, "left_semi"), row_count
    )
    return regular_chains.union(skewed_chains)


def _prepare_legs(flights: DataFrame) -> DataFrame:
    non_null_flights = flights.filter(all_not_null("crsdeptime", "origin", "dest"))
    delay_columns = ["depdelay", "arrdelay"]
    valid_flights = filter_valid_dates(
        filter_on_computed_columns(
            non_null_flights, delay_columns, all_not_null(*delay_columns)
        )
    )
    return valid_flights.select(*_SLOT_KEY, "origin", "dest", *delay_columns).toDF(
        *_AIRCRAFT_DAY_KEY, *_LEG_ORDER
    )


def _find_chains_by_day(legs: DataFrame, row_count: int) -> DataFrame:
    linked_runs = _link_adjacent_runs(
        _legs_to_runs(
            repartition_by_row_count(legs, _AIRCRAFT_DAY_KEY, row_count).distinct()
        ),
        _AIRCRAFT_DAY_KEY,
        _LEG_ORDER,
    )
    chains = _merge_linked_runs(
        linked_runs.filter("continues OR continued"), _AIRCRAFT_DAY_KEY, _LEG_ORDER
    )
    return chains.withColumnRenamed("run_no", "chain_no").select(
        *_AIRCRAFT_DAY_KEY, *_CHAIN_COLUMNS
    )


def _find_chains_by_slot(legs: DataFrame, row_count: int) -> DataFrame:
    """Find the runs within each slot (legs with the same departure time), then merge across slots.

    Only a slot's first and last run can extend into another slot. The interior runs are replaced by
    one summary row holding their chain count, so the per-day merge sees at most three rows per slot.
    """
    slot_window = Window.partitionBy(*_SLOT_KEY).orderBy("run_no")
    is_last = F.lead("run_no").over(slot_window).isNull()
    slot_position = (
        F.when(F.col("run_no") == 1, _HEAD).when(is_last, _TAIL).otherwise(_MIDDLE)
    )
    is_inner_chain = (F.col("part") == _MIDDLE) & (F.col("legs") > 1)
    legs_by_slot = repartition_by_row_count(legs.distinct(), _SLOT_KEY, row_count)
    runs = materialize(
        _merge_linked_runs(
            _link_adjacent_runs(_legs_to_runs(legs_by_slot), _SLOT_KEY, _LEG_ORDER),
            _SLOT_KEY,
            _LEG_ORDER,
        )
        .withColumn("part", slot_position)
        .withColumn("inner_no", F.count_if(is_inner_chain).over(slot_window)),
        "delay-runs",
    )
    inner_runs = runs.filter(F.col("part") == _MIDDLE)
    boundary_runs = runs.filter(F.col("part") != _MIDDLE)
    inner_counts = inner_runs.groupBy(*_SLOT_KEY, "part").agg(
        F.max("inner_no").alias("inner_chains")
    )
    slot_summaries = boundary_runs.unionByName(inner_counts, allowMissingColumns=True)

    order_by = ["crsdeptime", "part"]
    running_chain_count = F.expr("sum(coalesce(inner_chains, int(legs > 1)))").over(
        _cumulative_window(_AIRCRAFT_DAY_KEY, order_by)
    )
    merged_runs = _merge_linked_runs(
        _link_adjacent_runs(slot_summaries, _AIRCRAFT_DAY_KEY, order_by),
        _AIRCRAFT_DAY_KEY,
        order_by,
    ).withColumn("chain_no", running_chain_count)
    offsets = merged_runs.filter(all_not_null("inner_chains")).selectExpr(
        *_SLOT_KEY, "chain_no - inner_chains AS chains_before"
    )
    inner_chains = (
        inner_runs.filter("legs > 1")
        .join(offsets, _SLOT_KEY)
        .withColumn("chain_no", F.expr("chains_before + inner_no"))
    )
    boundary_chains = merged_runs.filter("inner_chains IS NULL AND legs > 1")
    chains = boundary_chains.select(*_AIRCRAFT_DAY_KEY, *_CHAIN_COLUMNS).union(
        inner_chains.select(*_AIRCRAFT_DAY_KEY, *_CHAIN_COLUMNS)
    )
    return chains.withColumn("chain_no", F.col("chain_no").cast("int"))


def _legs_to_runs(legs: DataFrame) -> DataFrame:
    return legs.selectExpr(
        "*", "first_arrdelay AS last_arrdelay", "1 legs", "0L knock_on_minutes"
    )


def _link_adjacent_runs(
    runs: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Flag whether each run ``continues`` the previous run and is ``continued`` by the next."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    late_arrival_airport = F.expr("if(last_arrdelay > 0, last_dest, NULL)")
    late_departure_airport = F.expr("if(first_depdelay > 0, first_origin, NULL)")
    continues = F.lag(late_arrival_airport).over(window) == late_departure_airport
    continued = F.lead(late_departure_airport).over(window) == late_arrival_airport
    return runs.withColumns(
        {
            "continues": continues.eqNullSafe(True),
            "continued": continued.eqNullSafe(True),
        }
    )


def _merge_linked_runs(
    linked_runs: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Merge each sequence of linked runs into its last row and number the results as ``run_no``.

    Running totals reuse the existing sort order, whereas a ``groupBy`` would require another
    sort.
    """
    window = _cumulative_window(partition_by, order_by)

    def value_at_run_start(value: Column) -> Column:
        return F.last(F.when(~F.col("continues"), value), ignorenulls=True).over(window)

    with_totals = linked_runs.withColumns(
        {
            "run_no": F.count_if(~F.col("continues")).over(window).cast("int"),
            "all_legs": F.sum("legs").over(window),
            "all_minutes": F.expr("sum(knock_on_minutes + first_depdelay)").over(
                window
            ),
        }
    )
    first_leg_columns = ("first_origin", "first_depdelay", "first_arrdelay")
    merged_columns = {
        **{name: value_at_run_start(F.col(name)) for name in first_leg_columns},
        "legs": (
            F.col("all_legs") - value_at_run_start(F.expr("all_legs - legs"))
        ).cast("int"),
        "knock_on_minutes": F.col("all_minutes")
        - value_at_run_start(F.expr("all_minutes - knock_on_minutes")),
    }
    last_runs = with_totals.withColumns(merged_columns).filter("NOT continued")
    return last_runs.drop("continues", "continued", "all_legs", "all_minutes")


def _cumulative_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
