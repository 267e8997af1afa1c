"""Tests for timetable rule boundaries and skew handling for oversized aircraft-day groups."""

import random
from datetime import date

import pytest

from skylag.sources.tables import load_flights
from skylag.timetable.delay_chains import find_delay_chains
from skylag.timetable.hubs import connection_counts
from skylag.timetable.journeys import earliest_arrivals
from tests.support import assert_rows_equal, flight, collect_tuples, typed_flights

NEW_YEARS_DAY = date(2008, 1, 1)


def make_flight_leg(origin, dest, crsdeptime, **overrides):
    return flight(origin=origin, dest=dest, crsdeptime=crsdeptime, **overrides)


def test_delay_chain_breaks_at_on_time_leg_or_route_gap(spark):
    records = [
        make_flight_leg("A", "B", 600, depdelay=0, arrdelay=20),
        make_flight_leg("B", "C", 800, depdelay=15, arrdelay=10),
        make_flight_leg("B", "C", 800, depdelay="15.0", arrdelay=" 10"),
        make_flight_leg("C", "D", 1000, depdelay=5, arrdelay=0),
        make_flight_leg("D", "E", 1200, depdelay=30, arrdelay=30),
        make_flight_leg("X", "F", 1400, depdelay=30, arrdelay=40),
        make_flight_leg("F", "G", 1600, depdelay=35, arrdelay=-1),
    ]
    expected = [
        ("N1", NEW_YEARS_DAY, 1, "A", "D", 3, 20, 20),
        ("N1", NEW_YEARS_DAY, 2, "X", "G", 2, 40, 35),
    ]
    assert_rows_equal(find_delay_chains(typed_flights(spark, records)), expected)


@pytest.mark.parametrize("times", [5, 150])
def test_splitting_skewed_aircraft_day_preserves_delay_chains(spark, times):
    rng = random.Random(times)
    records = [
        make_flight_leg(
            *rng.choices("AAAB", k=2),
            rng.randrange(times),
            depdelay=rng.randrange(7),
            arrdelay=rng.randrange(7),
            tailnum=rng.choice(["UNKNOWN"] * 20 + ["N1"]),
        )
        for _ in range(500)
    ]
    flights_df = typed_flights(spark, records)
    expected = collect_tuples(find_delay_chains(flights_df))
    assert len(expected) > 20
    assert_rows_equal(find_delay_chains(flights_df, crowded_rows=100), expected)


def test_skew_splitting_handles_edge_case_rows(spark, awkward_dir):
    flights_df = load_flights(spark, awkward_dir)
    assert_rows_equal(
        find_delay_chains(flights_df, crowded_rows=2),
        collect_tuples(find_delay_chains(flights_df)),
    )


def test_earliest_arrivals_require_min_connection_time_and_prefer_fewer_legs(spark):
    timetable = [
        make_flight_leg("ORD", "A", 600),
        make_flight_leg("A", "MISSED", 744),
        make_flight_leg("A", "B", 745),
        make_flight_leg("B", "C", 2330),
        make_flight_leg("ORD", "C", 2330),
        make_flight_leg("B", "D", 930),
        make_flight_leg("D", "FOURTH", 1800),
        make_flight_leg("A", "TOMORROW", 900, dayofmonth=2),
        make_flight_leg("ORD", "B", 100, cancelled=1),
    ]
    arrivals_df = earliest_arrivals(typed_flights(spark, timetable), "ORD").drop(
        "flight_date"
    )
    assert_rows_equal(
        arrivals_df, [("A", 420, 1), ("B", 525, 2), ("C", 1470, 1), ("D", 630, 3)]
    )


def test_connection_window_is_inclusive_and_spans_midnight(spark):
    arrival_at_2359 = make_flight_leg("A", "HUB", 2259)
    next_day_legs = {
        time: make_flight_leg("HUB", "B", time, dayofmonth=2)
        for time in (43, 44, 359, 400)
    }
    ineligible_legs = [
        next_day_legs[44] | {"dest": "A"},
        next_day_legs[44] | {"uniquecarrier": "BB"},
    ]
    timetable = [arrival_at_2359] * 2 + [
        make_flight_leg("A", "HUB", 900),
        *next_day_legs.values(),
        *ineligible_legs,
    ]
    counts_df = connection_counts(typed_flights(spark, timetable)).filter(
        "airport = 'HUB'"
    )
    assert collect_tuples(counts_df) == [("HUB", "AA", 3, 4, 1)]
