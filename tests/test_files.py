"""Test reading, ingesting and publishing files. All lines, including malformed ones, are synthetic."""

import gzip

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from skylag.delays.extracts import export_late_departures
from skylag.schema import RAW_FLIGHTS, TYPED_FLIGHTS
from skylag.sources.flight_files import (
    NON_STANDARD_HEADER_REASON,
    read_by_header,
    read_standard_files,
    read_year,
)
from skylag.sources.inbox import EMPTY_FILE_REASON, Inbox
from skylag.sources.lookup_files import read_airports, read_carriers
from skylag.sources.sinks import Publisher, write_result
from skylag.sources.tables import FlightTables
from skylag.warehouse.ingest import FlightIngest
from tests.support import (
    Stopped,
    assert_rows_equal,
    frame,
    stop_at_commit,
    collect_tuples,
)
from tests.support import csv_line as line

HEADER = ",".join(RAW_FLIGHTS)
SWAPPED_HEADER = HEADER.replace("origin,dest", "dest,origin")

INPUT_FILES = {
    "a/2007.csv": [
        HEADER,
        line(arrdelay=" 7 "),
        line(arrdelay=" 7 "),
        "",
        "  ",
        HEADER,
        "2007,1",
    ],
    "a/2008.csv": [
        HEADER.upper(),
        line(tailnum='"N1, ""leased"""', arrdelay="NA"),
        line() + ",x",
    ],
    "b [1] 50%+/2008.csv": [SWAPPED_HEADER, line(arrdelay=3)],
    "b [1] 50%+/2009.csv": [
        HEADER,
        line(tailnum='N"1'),
        line(uniquecarrier="NA", arrdelay=-2),
    ],
    "c/2009.csv": [HEADER],
    "c/2008.csv.bak": [HEADER, line()],
}

EXPECTED_LEDGER = [
    ("a/2007.csv", "loaded", 7, 4, 2, 1, 14),
    ("a/2008.csv", "loaded", 3, 1, 1, 1, 0),
    ("b [1] 50%+/2008.csv", "refused", 2, 0, 0, 0, 0),
    ("b [1] 50%+/2009.csv", "loaded", 3, 1, 1, 1, -2),
    ("c/2008.csv.bak", "ignored", 2, 0, 0, 0, 0),
    ("c/2009.csv", "loaded", 1, 1, 0, 0, 0),
]


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "in box"
    for name, lines in INPUT_FILES.items():
        (inbox_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox_dir / name).write_text("".join(f"{text}\n" for text in lines))
    return inbox_dir


def test_reads_standard_files_and_rejects_non_standard_headers(spark, inbox, caplog):
    scan = read_standard_files(spark, str(inbox))
    assert scan.refused == {"b [1] 50%+/2008.csv": NON_STANDARD_HEADER_REASON}
    assert "refused b [1] 50%+/2008.csv" in caplog.text
    assert scan.flights.dtypes == [("file_name", "string"), *TYPED_FLIGHTS.items()]
    assert_rows_equal(
        scan.flights.select("file_name", "uniquecarrier", "tailnum", "arrdelay"),
        [
            ("a/2007.csv", "AA", "N1", 7),
            ("a/2007.csv", "AA", "N1", 7),
            ("a/2007.csv", None, None, None),
            ("a/2008.csv", "AA", 'N1, "leased"', None),
            ("a/2008.csv", "AA", "N1", 0),
            ("b [1] 50%+/2009.csv", "AA", 'N"1', 0),
            ("b [1] 50%+/2009.csv", "NA", "N1", -2),
        ],
    )


def test_reads_glob_with_schema_inference(spark, inbox):
    flights = read_standard_files(spark, f"{inbox}/a/*.csv", infer_types=True).flights
    dtypes = dict(flights.dtypes)
    assert (dtypes["crselapsedtime"], dtypes["arrdelay"]) == ("int", "string")
    assert_rows_equal(
        flights.groupBy("file_name").count(), [("2007.csv", 3), ("2008.csv", 2)]
    )


def test_read_year_maps_columns_by_header_and_prunes_other_files(spark, inbox):
    (inbox / "2008.csv").write_text('"DEST",Year,dest\nJFK,2007,BOS\n')
    flights = read_year(spark, str(inbox), 2008).flights
    assert all(path.endswith("/2008.csv") for path in flights.inputFiles())
    expected = [(2008, "ORD", "SFO")] * 2 + [(2008, "SFO", "ORD"), (2007, None, "JFK")]
    assert_rows_equal(flights.select("year", "origin", "dest"), expected)
    assert read_year(spark, str(inbox), 1999).flights.count() == 0


def test_headerless_files_yield_null_rows_in_single_scan(spark, tmp_path, capsys):
    for i in range(3):
        lines = [line(flightnum=flightnum) for flightnum in (i, 0, 1, 2)]
        (tmp_path / f"{i}.csv").write_text("\n".join(lines))
    flights = read_by_header(spark, str(tmp_path), columns=["year", "dest"]).flights
    flights.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert_rows_equal(flights, [(f"{i}.csv", None, None) for i in range(3)] * 2)


def test_malformed_file_does_not_fail_read(spark, tmp_path, caplog):
    (tmp_path / "junk.csv").write_text("x" * 200_000 + "\nmore junk\n")
    flights = read_by_header(spark, str(tmp_path), columns=["year"]).flights
    assert collect_tuples(flights) == [("junk.csv", None)]
    assert "junk.csv has no usable header" in caplog.text


def test_header_detection_handles_bom_gzip_and_edge_case_files(spark, tmp_path):
    for name in ("marked.csv", "_marked.csv"):
        (tmp_path / name).write_text(
            "first\r\n" + "later\r\n" * 5000, encoding="utf-8-sig"
        )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"first\nlater\n"))
    (tmp_path / "unended.csv").write_text("first")
    (tmp_path / "blank.csv").write_text("\nlater\n")
    (tmp_path / "empty.csv").touch()
    source = Inbox(spark, str(tmp_path))
    headers, errors = source.headers(*source.lots(), ["first"])
    expected = dict.fromkeys(
        ["marked.csv", "_marked.csv", "packed.csv.gz", "unended.csv"], True
    )
    expected["blank.csv"] = False
    assert {name: header.exact for name, header in headers.items()} == expected
    assert errors == {"empty.csv": EMPTY_FILE_REASON}


def test_header_detection_reads_only_start_of_file(spark, tmp_path):
    compressed = gzip.compress("\n".join(["first", *map(str, range(500_000))]).encode())
    (tmp_path / "unreadable_end.csv.gz").write_bytes(compressed[: len(compressed) // 2])
    source = Inbox(spark, str(tmp_path))
    headers, errors = source.headers(*source.lots(), ["first"])
    assert headers["unreadable_end.csv.gz"].exact and not errors


def test_file_split_across_partitions_loses_no_rows(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    lines = [HEADER, *(line(flightnum=i) for i in range(300))]
    (tmp_path / "2008.csv").write_text("\n".join(lines))
    flights = read_standard_files(spark, str(tmp_path / "2008.csv")).flights
    assert_rows_equal(flights.select("flightnum"), [(i,) for i in range(300)])


def test_lookup_files_preserve_strings_verbatim(spark, tmp_path):
    path = tmp_path / "lookup.csv"
    path.write_text(
        'a,b\nNA,"Air ""One"", Inc.",x,,1.5,NA\n\n  \n"", back\\slash \nZZ\n'
    )
    expected = [("NA", 'Air "One", Inc.'), (None, " back\\slash "), ("ZZ", None)]
    assert collect_tuples(read_carriers(spark, str(path))) == expected
    assert collect_tuples(read_airports(spark, str(path)))[0][2:] == (
        "x",
        None,
        1.5,
        None,
    )


def test_incremental_load_processes_each_file_exactly_once(spark, inbox, tmp_path):
    path = str(tmp_path / "table")
    assert FlightIngest(spark, path).load(str(inbox), max_files=2) == 2
    ingest = FlightIngest(spark, path)
    assert [ingest.load(str(inbox), files_per_load=3) for _ in range(2)] == [4, 0]
    assert_rows_equal(ingest.summary(), EXPECTED_LEDGER)
    assert_rows_equal(
        ingest.quarantine(),
        [
            ("a/2007.csv", "too few fields", "2007,1"),
            ("a/2008.csv", "too many fields", line() + ",x"),
            ("b [1] 50%+/2009.csv", "broken quoting", line(tailnum='N"1')),
        ],
    )


@pytest.mark.parametrize("commit_no", [1, 2])
def test_load_recovers_from_crash_at_either_commit(spark, inbox, tmp_path, commit_no):
    path = str(tmp_path / "table")
    with stop_at_commit(commit_no), pytest.raises(Stopped):
        FlightIngest(spark, path).load(str(inbox))
    restarted = FlightIngest(spark, path)
    restarted.load(str(inbox))
    assert_rows_equal(restarted.summary(), EXPECTED_LEDGER)


@pytest.mark.parametrize("sink_format", ["parquet", "orc", "json", "csv"])
def test_publish_is_lossless_and_respects_save_mode(spark, tmp_path, sink_format):
    rows = [(None, None), ("", 0.1 + 0.2), (' a "b",\nc ', 1e300), ("NA", -1.0)]
    df = frame(spark, rows, "text string, number double")
    publisher = Publisher(str(tmp_path), sink_format, mode="overwrite")
    publisher.publish("result", df.union(df))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        Publisher(str(tmp_path), sink_format).publish("result", df)
    assert sorted(collect_tuples(publisher.publish("result", df)), key=repr) == sorted(
        rows, key=repr
    )


def test_write_result_forwards_options_and_partitioning(spark, tmp_path):
    df = frame(spark, [(2008, 1, 2)], "year int, a int, b int")
    write_result(df, "csv", str(tmp_path / "out"), partition_by=["year"], sep=";")
    assert [path.read_text() for path in tmp_path.glob("out/year=2008/*.csv")] == [
        "a;b\n1;2\n"
    ]


def test_export_preserves_sort_order_across_part_files(
    spark, setting, sample_dir, tmp_path
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tables = FlightTables.load(spark, sample_dir)
    exported_df = export_late_departures(
        tables.flights, tables.carriers, Publisher(str(tmp_path))
    )
    parts = sorted(tmp_path.glob("late_departures/part-*"))
    ranks = [
        rank for part in parts for rank in pq.read_table(part)["delay_rank"].to_pylist()
    ]
    assert len(parts) > 1
    assert ranks == sorted(ranks) == [row.delay_rank for row in exported_df.collect()]
