"""Tests for the time-based analyses, using boundary cases and a brute-force pairwise reference."""

import random
from collections import Counter
from datetime import datetime

import pytest

from skylag.sources.sinks import Publisher
from skylag.timetable.fleet import run_fleet_report
from skylag.timetable.ground import departure_queues, find_rebookings
from skylag.timetable.hubs import missed_connections
from skylag.timetable.padding import schedule_padding
from tests.support import assert_rows_equal, flight, typed_flights


def at(offset_minutes, **overrides):
    """Build a flight record scheduled to depart ``offset_minutes`` after the start of 2008."""
    day, minute_of_day = divmod(offset_minutes, 1440)
    return flight(
        dayofmonth=day + 1,
        crsdeptime=minute_of_day // 60 * 100 + minute_of_day % 60,
        **overrides,
    )


@pytest.mark.parametrize("min_wait, max_wait", [(45, 240), (0, 127), (30, 30)])
def test_missed_connections_match_brute_force_reference(spark, min_wait, max_wait):
    rng = random.Random(max_wait)
    legs = []
    counts = Counter()
    for _ in range(400):
        sampled_delays = [
            rng.choice([None, 0, rng.randint(-30, 200)]) for _ in range(2)
        ]
        delays = dict(zip(("arrdelay", "depdelay"), sampled_delays))
        endpoints = dict(zip(("origin", "dest"), rng.sample("ABC", 2)))
        legs.append((rng.randint(1000, 1900), endpoints | delays))
    for inbound_departure, inbound in legs:
        for outbound_departure, outbound in legs:
            layover, hub = outbound_departure - inbound_departure - 60, inbound["dest"]
            is_onward_leg = (
                hub == outbound["origin"] and outbound["dest"] != inbound["origin"]
            )
            if is_onward_leg and min_wait <= layover <= max_wait:
                counts[hub, "all"] += 1
                if None not in (inbound["arrdelay"], outbound["depdelay"]):
                    counts[hub, "measured"] += 1
                    counts[hub, "missed"] += (
                        layover + outbound["depdelay"] - inbound["arrdelay"] < min_wait
                    )
    flights_df = typed_flights(
        spark, [at(minute, **overrides) for minute, overrides in legs]
    )
    assert_rows_equal(
        missed_connections(flights_df, min_wait, max_wait).drop(
            "uniquecarrier", "missed_share"
        ),
        [
            (hub, *(counts[hub, metric] for metric in ("all", "measured", "missed")))
            for hub in "ABC"
        ],
    )


def test_departure_queue_spans_midnight_and_excludes_interval_bounds(spark):
    records = [
        at(1430, taxiout=20),
        at(1420, depdelay=10, taxiout=30),
        at(1449, taxiout=1),
    ]
    records += [at(1455, depdelay=-5, taxiout=6), at(1431, taxiout=99, cancelled=1)]
    expected = [("ORD", 0, 2, 25.0), ("ORD", 2, 1, 1.0), ("ORD", 1, 1, 6.0)]
    assert_rows_equal(departure_queues(typed_flights(spark, records)), expected)


def test_rebooking_selects_next_flight_by_actual_departure(spark):
    cancelled_flights = [at(minute, cancelled=1) for minute in (600, 600, 601, 9001)]
    operated_flights = [
        at(590, depdelay=10, uniquecarrier=c, flightnum=n)
        for c, n in [(None, 1), ("BB", 8)]
    ]
    operated_flights += [
        at(600, uniquecarrier="BB", flightnum=None),
        at(700, diverted=1),
    ]
    operated_flights.append(at(9000, flightnum=5))
    rebookings_df = find_rebookings(
        typed_flights(spark, cancelled_flights + operated_flights)
    )
    assert_rows_equal(
        rebookings_df.select(
            "scheduled_at", "next_carrier", "next_flightnum", "wait_minutes"
        ),
        [(datetime(2008, 1, 1, 10), "BB", 8, 0)] * 2
        + [(datetime(2008, 1, 1, 10, 1), "AA", 5, 8399)]
        + [(datetime(2008, 1, 7, 6, 1), None, None, None)],
    )


def test_schedule_padding_uses_lower_median_across_all_carriers(spark):
    cases = [
        ("AA", 50, -10),
        ("AA", 52, -9),
        ("AA", 70, 1),
        ("BB", 40, 0),
        ("BB", 0, 0),
    ]
    records = [
        flight(uniquecarrier=c, actualelapsedtime=t, arrdelay=d) for c, t, d in cases
    ]
    padding_df = schedule_padding(typed_flights(spark, records)).drop(
        "year", "origin", "dest"
    )
    assert_rows_equal(
        padding_df, [("AA", 3, 50, 10.0, 2, 1), ("BB", 1, 50, 10.0, 1, 1)]
    )


def test_fleet_report_tracks_aircraft_across_days(spark, tmp_path):
    legs = [
        (0, "A", "B"),
        (0, "A", "B"),
        (60, "B", "C"),
        (119, "C", "D"),
        (5000, "D", "E"),
    ]
    legs += [(6000, "A", "B")]
    records = [
        at(minute, origin=origin, dest=dest, actualelapsedtime=60)
        for minute, origin, dest in legs
    ]
    records += [
        at(0, tailnum=tailnum, actualelapsedtime=5) for tailnum in ("N2", "NA", "")
    ]
    report_df = run_fleet_report(
        typed_flights(spark, records), Publisher(str(tmp_path))
    )
    assert_rows_equal(
        report_df, [("N1", 5, 300, 2, 1, 1, 0), ("N2", 1, 5, 0, 0, 0, None)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/fleet_legs").select("kind", "ground_minutes"),
        [
            (None, None),
            (None, None),
            ("turn", 0),
            ("clash", -1),
            ("turn", 4821),
            ("break", 940),
        ],
    )
