"""Tests for warehouse tables: the scope of incremental writes and recovery from mid-job failures."""

from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F

from skylag.cli import main
from skylag.sources.filesystem import Folder
from skylag.warehouse.corrected_flights import CorrectedFlights
from skylag.warehouse.delay_summary import CarrierDelaySummary
from skylag.warehouse.history import FlightHistory
from skylag.warehouse.mart import FlightMart
from skylag.warehouse.versioned_table import VersionedTable
from skylag.warehouse.yearly_table import YearlyFlightTable
from tests.support import (
    Stopped,
    assert_rows_equal,
    flight,
    frame,
    create_raw_flights_df,
    count_rows_on_disk,
    create_test_tables,
    stop_at_commit,
    collect_tuples,
    typed_flights,
    update,
    create_updates_df,
    write_tables,
)

LATER_TIMESTAMP = datetime(2008, 1, 3)


def test_upsert_is_atomic_and_rewrites_only_affected_partitions(spark, tmp_path):
    def create_df(*rows):
        return frame(spark, rows, "part int, name string, score int")

    schema = {"part": "int", "name": "string", "score": "int"}
    table = VersionedTable(spark, str(tmp_path), schema, ["part"])
    assert table.read().dtypes == list(schema.items()) and table.read().isEmpty()
    initial_rows = [(1, "a", 1), (None, None, 2), (None, "b", 3)]
    table.commit(create_df(*initial_rows))
    snapshot_df = table.read()
    unaffected_dirs = table.live_folders({(1,)})
    updates_df = create_df((None, None, 20), (2, "c", 4))
    with stop_at_commit(1), pytest.raises(Stopped):
        table.upsert(updates_df, ["part", "name"], batch_id=7)
    assert_rows_equal(table.read(), initial_rows)
    table.upsert(updates_df, ["part", "name"], batch_id=7)
    assert_rows_equal(
        table.read(), [(1, "a", 1), (None, None, 20), (None, "b", 3), (2, "c", 4)]
    )
    assert (table.version, table.last_batch, table.live_folders({(1,)})) == (
        2,
        7,
        unaffected_dirs,
    )
    assert_rows_equal(snapshot_df, initial_rows)
    assert table.has_applied(7) and not table.has_applied(8)
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        table.has_applied(0)


def test_append_respects_max_folders(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), {"id": "bigint"})
    for row_id in range(4):
        table.append(spark.range(row_id, row_id + 1), max_folders=2)
        assert len(table.live_folders()) <= 2
    assert_rows_equal(table.read(), [(0,), (1,), (2,), (3,)])


def test_version_file_is_never_overwritten(spark, tmp_path):
    directory = Folder(spark, str(tmp_path))
    directory.create("1.json", "first")
    with pytest.raises(FileExistsError):
        directory.create("1.json", "second")
    assert directory.read("1.json") == "first"


def test_reload_year_leaves_other_partitions_unchanged(spark, tmp_path):
    def get_other_partition_mtimes():
        files = tmp_path.glob("table/*/*.parquet")
        return {
            path: path.stat().st_mtime_ns
            for path in files
            if "year=2008" not in str(path)
        }

    table = YearlyFlightTable(spark, str(tmp_path / "table"))
    table.create(
        create_raw_flights_df(
            spark, [flight(year=year) for year in (2007, 2008, 2008, None)]
        )
    )
    mtimes_before = get_other_partition_mtimes()
    table.reload_year(
        create_raw_flights_df(
            spark, [flight(arrdelay=5), flight(year=2007, arrdelay=9)]
        ),
        2008,
    )
    assert get_other_partition_mtimes() == mtimes_before and len(mtimes_before) == 2
    assert_rows_equal(
        table.read().select("year", "arrdelay"), [(2007, 0), (2008, 5), (None, 0)]
    )


def test_merge_ignores_stale_and_duplicate_updates(spark, tmp_path):
    flights = CorrectedFlights(spark, str(tmp_path))
    flights.create(
        typed_flights(spark, [flight(flightnum=number) for number in (1, 1, 2, 3, 3)])
    )
    first_batch = [
        update(1, month="01", reported_at=LATER_TIMESTAMP, arrdelay=5),
        update(2, flightnum=2, reported_at=LATER_TIMESTAMP, change_kind="D"),
        update(3, change_kind="u"),
        update(4, month="NA"),
    ]
    flights.merge(create_updates_df(spark, first_batch))
    versions_before = flights.table.version, flights.quarantine.version
    flights.merge(
        create_updates_df(
            spark, [*first_batch, update(8, arrdelay=99), update(9, flightnum=2)]
        )
    )
    assert (flights.table.version, flights.quarantine.version) == versions_before
    current_df = flights.read().select("flightnum", "arrdelay", "update_id")
    assert_rows_equal(current_df, [(1, 5, 1), (3, 0, None), (3, 0, None)])
    rejected_df = flights.quarantine.read().select("update_id", "reason")
    assert_rows_equal(rejected_df, [(3, "unknown change_kind"), (4, "no usable month")])


@pytest.mark.parametrize("commit_no", [1, 2])
def test_summary_recovers_from_failure_at_either_commit(spark, tmp_path, commit_no):
    base_records = [
        flight(arrdelay=10),
        flight(arrdelay=30),
        flight(flightnum=2, arrdelay=2),
    ]
    base_records += [flight(month=2, arrdelay=7), flight(year=2007, arrdelay=1)]
    summary = CarrierDelaySummary(spark, str(tmp_path))
    summary.create(typed_flights(spark, base_records))
    unaffected_dirs = summary.totals.live_folders({(2007,)})
    batch_df = create_updates_df(
        spark, [update(1, arrdelay=4), update(2, month=2, change_kind="D")]
    )
    with stop_at_commit(commit_no), pytest.raises(Stopped):
        summary.apply(batch_df)
    summary.apply(batch_df)
    versions_before = summary.totals.version, summary.effects.version
    summary.apply(batch_df)
    assert (summary.totals.version, summary.effects.version) == versions_before
    assert_rows_equal(
        summary.read(), [("AA", 2008, 1, 2, 3.0), ("AA", 2007, 1, 1, 1.0)]
    )
    assert summary.totals.live_folders({(2007,)}) == unaffected_dirs


def test_cli_commands_build_and_update_tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, flights=[flight()], flight_updates=[update(1, arrdelay=8)]
    )
    for command in ("build-table", "merge", "refresh", "history", "publish-mart"):
        main([command, "--data", data_dir, "--table", f"{data_dir}/{command}"])
    main(
        [
            "build-table",
            "--data",
            data_dir,
            "--table",
            f"{data_dir}/build-table",
            "--reload-year",
            "2008",
        ]
    )
    yearly_df = YearlyFlightTable(spark, f"{data_dir}/build-table").read()
    assert yearly_df.count() == 1
    assert collect_tuples(
        CorrectedFlights(spark, f"{data_dir}/merge").read().select("arrdelay")
    ) == [(8,)]
    summary = CarrierDelaySummary(spark, f"{data_dir}/refresh")
    assert collect_tuples(summary.read()) == [("AA", 2008, 1, 1, 8.0)]
    assert FlightHistory(spark, f"{data_dir}/history").read().count() == 2
    assert FlightMart(spark, f"{data_dir}/publish-mart").read()["facts"].count() == 1


def test_append_compaction_does_not_rewrite_large_folder(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), {"id": "bigint"})
    table.append(spark.range(10_000))
    for _ in range(4):
        table.append(spark.range(1), max_folders=3)
    assert table.read().count() == 10_004 and len(table.live_folders()) <= 3
    assert count_rows_on_disk(tmp_path) < 10_010


def test_current_version_lookup_uses_few_existence_checks(spark, tmp_path):
    (tmp_path / "versions").mkdir()
    for version in range(1, 1501):
        manifest = f'{{"version": {version}, "last_batch": -1, "folders": {{}}}}'
        (tmp_path / f"versions/{version:010d}.json").write_text(manifest)
    table = VersionedTable(spark, str(tmp_path), {"id": "bigint"})
    with mock.patch.object(
        Folder, "contains", autospec=True, side_effect=Folder.contains
    ) as spy:
        assert table.version == 1500 and spy.call_count < 50
        spy.reset_mock()
        assert table.version == 1500 and spy.call_count == 1


def test_corrected_flights_preserve_non_updated_columns(
    spark, tmp_path, without_broadcast
):
    flights = CorrectedFlights(spark, str(tmp_path))
    base_records = [
        flight(tailnum="N7"),
        flight(tailnum="N7"),
        flight(flightnum=2),
        flight(flightnum=3),
    ]
    flights.create(typed_flights(spark, base_records))
    flights.merge(
        create_updates_df(
            spark, [update(1, arrdelay=5), update(4, flightnum=2, change_kind="D")]
        )
    )
    flights.compact(2008, 1)
    assert flights.table.read().count() == 3
    second_batch = [
        update(5, arrdelay=6),
        update(3, flightnum=2),
        update(6, flightnum=9),
    ]
    flights.merge(create_updates_df(spark, second_batch))
    current_df = flights.flights().select("flightnum", "arrdelay", "tailnum")
    assert_rows_equal(current_df, [(1, 6, "N7"), (3, 0, "N1"), (9, 0, None)])


def test_single_day_batch_prunes_other_day_partitions(spark, tmp_path):
    summary = CarrierDelaySummary(spark, str(tmp_path))
    records = [flight(dayofmonth=day, arrdelay=day) for day in (1, 2, 3)]
    summary.create(typed_flights(spark, records))
    other_day_files = list(tmp_path.glob("filed/data/*/*/*/day=[13]/*.parquet"))
    for path in other_day_files:
        path.write_text("deliberately corrupted for the test")
    summary.apply(create_updates_df(spark, [update(1, dayofmonth=2, arrdelay=11)]))
    assert len(other_day_files) == 2 and collect_tuples(summary.read()) == [
        ("AA", 2008, 1, 3, 5.0)
    ]


def test_history_orders_late_arriving_update_by_event_time(spark, tmp_path):
    jan_2, jan_3, jan_4 = (datetime(2008, 1, day) for day in (2, 3, 4))
    history = FlightHistory(spark, str(tmp_path))
    history.create(typed_flights(spark, [flight(), flight(origin=None, arrdelay=7)]))
    batch = [update(1, arrdelay=1), update(2, reported_at=jan_4, change_kind="D")]
    history.apply(create_updates_df(spark, batch * 2))
    history.apply(create_updates_df(spark, [update(3, reported_at=jan_3, arrdelay=3)]))
    version_before = history.table.version
    history.apply(create_updates_df(spark, batch))
    assert history.table.version == version_before
    assert_rows_equal(
        history.read().select("arrdelay", "valid_from", "valid_to", "replaced_by"),
        [
            (0, None, jan_2, 1),
            (1, jan_2, jan_3, 3),
            (3, jan_3, jan_4, 2),
            (7, None, None, None),
        ],
    )
    for timestamp, delays in {
        datetime(2008, 1, 1): [0, 7],
        jan_3: [3, 7],
        jan_4: [7],
    }.items():
        assert (
            sorted(row.arrdelay for row in history.as_of(timestamp).collect()) == delays
        )


def test_mart_is_replaced_only_when_validation_passes(spark, tmp_path):
    mart = FlightMart(spark, str(tmp_path))
    mart.publish(create_test_tables(spark, [flight()]))
    records = [
        flight(month=4, dest="TWO", arrdelay=8),
        flight(month=13, uniquecarrier=None),
    ]
    mart.publish(create_test_tables(spark, records))
    with mock.patch("skylag.warehouse.mart._key", lambda column: F.lit(0)):
        with pytest.raises(ValueError, match="members"):
            mart.publish(create_test_tables(spark, [flight()]))
    expected = [
        (2008, 2, "aa", "IL", None, 1, 1, 8.0),
        (None, None, None, "IL", None, 1, 0, None),
    ]
    assert_rows_equal(mart.quarterly_delays(), expected)
