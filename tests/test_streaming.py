"""Test each streaming job on two micro-batches, failing once after the second is written."""

import shutil
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skylag.cli import main
from skylag.schema import FLIGHT_UPDATES, RAW_FLIGHTS
from skylag.streaming.corrections import DailyUpdateCounts, LatestFlightState
from skylag.streaming.delays import MonthlyAirportDelay, RouteDelayLeaderboard
from skylag.streaming.episodes import DelayEpisodes
from skylag.streaming.feeds import flight_feed, update_feed
from skylag.streaming.services import ServiceRegistry
from tests.support import (
    Stopped,
    build_arrow_table,
    assert_rows_equal,
    flight,
    frame,
    count_rows_on_disk,
    collect_tuples,
    update,
)

FEED_COLUMNS = {flight_feed: RAW_FLIGHTS, update_feed: FLIGHT_UPDATES}


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that writes an input file and runs the job until it catches up.

    With ``replay``, the first run fails after writing, so Spark reprocesses the same batch.
    """
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_batch(job, feed, records, replay=False):
        file_name = f"{len(list(inbox.iterdir()))}.parquet"
        pq.write_table(
            build_arrow_table(records, FEED_COLUMNS[feed]), inbox / file_name
        )
        original_apply = job.apply

        def apply_then_fail(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            raise Stopped

        if replay:
            with monkeypatch.context() as patch:
                patch.setattr(job, "apply", apply_then_fail)
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    job.start(feed(spark, str(inbox))).awaitTermination()
        job.start(feed(spark, str(inbox))).awaitTermination()
        return job.read()

    return run_batch


@pytest.fixture
def carriers(spark):
    return frame(
        spark,
        [("AA", "A"), ("BB", "B"), ("BB", "B")],
        "code string, description string",
    )


def test_monthly_delay_upserts_only_changed_groups(spark, output, deliver, carriers):
    job = MonthlyAirportDelay(spark, output, carriers)
    deliver(job, flight_feed, [flight(arrdelay=5), flight(month="NA", arrdelay=10)])
    second_batch = [
        flight(month=None, uniquecarrier=code, arrdelay=40) for code in ("BB", "ZZ")
    ]
    expected = [("SFO", 1, "Jan", 1, 5.0), ("SFO", None, None, 3, 30.0)]
    assert_rows_equal(deliver(job, flight_feed, second_batch, replay=True), expected)


def test_leaderboard_accumulates_delay_for_routes_outside_top_k(spark, output, deliver):
    job = RouteDelayLeaderboard(spark, output, size=1)
    first_batch = [flight(arrdelay=50), flight(dest="JFK", arrdelay=40)]
    assert collect_tuples(deliver(job, flight_feed, first_batch)) == [
        (1, "ORD", "SFO", 1, 50, 50.0)
    ]
    leaderboard_df = deliver(
        job, flight_feed, [flight(dest="JFK", arrdelay=20)], replay=True
    )
    assert collect_tuples(leaderboard_df) == [(1, "ORD", "JFK", 2, 60, 30.0)]


def test_out_of_order_record_updates_service_first_date(
    spark, output, deliver, carriers
):
    job = ServiceRegistry(
        spark, output, carriers, frame(spark, [("SFO",)], "iata string")
    )
    deliver(job, flight_feed, [flight(month=5), flight(flightnum=None, month=13)])
    second_batch = [
        flight(month=2),
        flight(flightnum=None, month=0),
        flight(dest="XXX"),
    ]
    assert_rows_equal(
        deliver(job, flight_feed, second_batch, replay=True),
        [
            ("ORD", "SFO", "AA", 1, date(2008, 2, 1), date(2008, 5, 1)),
            ("ORD", "SFO", "AA", None, None, None),
        ],
    )


def test_out_of_order_record_merges_episodes_across_year_boundary(
    spark, output, deliver
):
    def make_new_years_eve_flight(departure_time, delay):
        return flight(
            year=2007,
            month=12,
            dayofmonth=31,
            crsdeptime=departure_time,
            depdelay=delay,
        )

    job = DelayEpisodes(spark, output)
    separate_flights = [
        make_new_years_eve_flight(2100, 60),
        flight(crsdeptime=100, depdelay=70),
    ]
    assert (
        deliver(
            job, flight_feed, [*separate_flights, flight(crsdeptime=301, depdelay=61)]
        ).count()
        == 3
    )
    gap_flights = [
        make_new_years_eve_flight(2300, 90),
        flight(crsdeptime=200, depdelay=59),
    ]
    assert_rows_equal(
        deliver(job, flight_feed, gap_flights, replay=True),
        [
            ("ORD", datetime(2007, 12, 31, 21), datetime(2008, 1, 1, 1), 3, 90),
            ("ORD", datetime(2008, 1, 1, 3, 1), datetime(2008, 1, 1, 3, 1), 1, 61),
        ],
    )


def test_daily_counts_deduplicate_and_quarantine_overdue_or_undated_updates(
    spark, output, deliver
):
    job = DailyUpdateCounts(spark, output)
    on_time = update(1, received_at=datetime(2008, 1, 3), change_kind="D")
    overdue = update(2, received_at=datetime(2008, 1, 3, 0, 0, 1), change_kind="D")
    deliver(job, update_feed, [on_time, overdue, overdue])
    second_batch = [
        on_time,
        overdue,
        update(3, reported_at=None),
        update(4, change_kind=None),
    ]
    counts_df = deliver(job, update_feed, second_batch, replay=True)
    assert collect_tuples(counts_df) == [(date(2008, 1, 2), "AA", 2, 1, 1)]
    quarantined_df = job.set_aside.read().select("update_id", "standing")
    assert_rows_equal(quarantined_df, [(2, "overdue"), (3, "undated")])


def test_stale_updates_do_not_overwrite_rows_or_undo_deletes(spark, output, deliver):
    job = LatestFlightState(spark, output)
    first_batch = [
        update(5, arrdelay=5),
        update(6, flightnum=2, change_kind="D"),
        update(7, flightnum=3),
    ]
    deliver(job, update_feed, first_batch)
    second_batch = [
        update(1),
        update(2, flightnum=2),
        update(8, flightnum=3, change_kind="D"),
    ]
    latest_df = deliver(job, update_feed, second_batch, replay=True)
    assert collect_tuples(latest_df) == [(2008, 1, 1, "AA", 1, "ORD", 5, "SFO", 5, 0)]


def test_stream_runs_from_cli(spark, tmp_path, output):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        build_arrow_table([flight(arrdelay=9)], RAW_FLIGHTS),
        tmp_path / "inbox/0.parquet",
    )
    main(
        ["stream", "route-board", "--inbox", str(tmp_path / "inbox"), "--table", output]
    )
    assert collect_tuples(RouteDelayLeaderboard(spark, output).read()) == [
        (1, "ORD", "SFO", 1, 9, 9.0)
    ]


@pytest.mark.parametrize(
    "job_class, feed, record",
    [
        (DelayEpisodes, flight_feed, flight(depdelay=70)),
        (DailyUpdateCounts, update_feed, update(1)),
    ],
)
def test_single_batch_table_rejects_restart_with_new_checkpoint(
    spark, output, deliver, job_class, feed, record
):
    original_rows = collect_tuples(deliver(job_class(spark, output), feed, [record]))
    ignore_checkpoint = shutil.ignore_patterns("checkpoint")
    restored_path = shutil.copytree(
        output, f"{output}-restored", ignore=ignore_checkpoint
    )
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        deliver(
            job_class(spark, restored_path),
            feed,
            [record | {"update_id": 2, "month": 5}],
        )
    assert collect_tuples(job_class(spark, restored_path).read()) == original_rows


@pytest.mark.parametrize(
    "stream, rows_due", [("services", 1), ("latest", 2), ("daily", 4)]
)
def test_small_batch_writes_only_incremental_rows(
    spark, output, deliver, carriers, stream, rows_due
):
    def make_updates(flight_numbers):
        """Return one valid update and one undated, invalid update for each flight number."""
        valid_updates = [
            update(n, flightnum=n, reported_at=datetime(2008, 1, 1 + n % 28))
            for n in flight_numbers
        ]
        return valid_updates + [
            update(-n, flightnum=n, reported_at=None, change_kind="X")
            for n in flight_numbers
        ]

    airports_df = frame(spark, [("SFO",)], "iata string")
    job, feed = {
        "services": (
            ServiceRegistry(spark, output, carriers, airports_df),
            flight_feed,
        ),
        "latest": (LatestFlightState(spark, output), update_feed),
        "daily": (DailyUpdateCounts(spark, output), update_feed),
    }[stream]
    deliver(job, feed, make_updates(range(1, 500)))
    initial_row_count = count_rows_on_disk(output)
    deliver(job, feed, make_updates(range(499, 501)))
    assert count_rows_on_disk(output) - initial_row_count == rows_due
