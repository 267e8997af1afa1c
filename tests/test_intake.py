"""Test ingestion of edge-case and corrupt files. All file names and contents are synthetic."""

import gzip
import pickle

import pytest

from skylag.jobs.inputs import CsvInputs
from skylag.network.graphs import flight_edges
from skylag.schema import RAW_FLIGHTS
from skylag.sources.flight_files import (
    NON_STANDARD_HEADER_REASON,
    STANDARD_COLUMNS,
    infer_file_schemas,
    read_by_header,
    read_standard_files,
    read_year,
)
from skylag.sources.inbox import EMPTY_FILE_REASON, Inbox
from skylag.sources.lookup_files import (
    read_airports_by_header,
    read_carriers_by_header,
    read_airports,
    read_carriers,
)
from skylag.warehouse.ingest import FlightIngest
from tests.support import assert_rows_equal, csv_line, collect_tuples

HEADER = ",".join(RAW_FLIGHTS)
VALID_CSV = f"{HEADER}\n{csv_line(arrdelay=5)}\n".encode()
VALID_FILE_NAMES = [
    ".2006.csv",
    "2008.csv",
    "_new/2008.csv",
    "a:b.csv",
    "d1/_2007.csv",
    "é %/_1.csv",
]
TRUNCATED_GZIP = gzip.compress(VALID_CSV * 50)[:25]


def write_input_files(input_dir, files):
    for name, content in files.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(input_dir)


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    invalid_files = {
        "notes.gz": "plain\ntext\n",
        "cut.csv.gz": TRUNCATED_GZIP,
        "empty.csv": "",
    }
    invalid_files |= {"dump.json": "x" * 30_000_000, "wide.csv": "year," * 400_000}
    return write_input_files(
        tmp_path_factory.mktemp("é in box"),
        dict.fromkeys(VALID_FILE_NAMES, VALID_CSV) | invalid_files,
    )


def test_every_file_is_read_or_rejected_with_reason(spark, inbox):
    scan = read_standard_files(spark, inbox, "*")
    assert_rows_equal(
        scan.flights.select("file_name", "arrdelay"),
        [(name, 5) for name in VALID_FILE_NAMES],
    )
    reasons = {name: reason.split(":")[0] for name, reason in scan.refused.items()}
    header_errors = dict.fromkeys(
        ["notes.gz", "dump.json", "wide.csv"], NON_STANDARD_HEADER_REASON
    )
    assert reasons == header_errors | {
        "empty.csv": EMPTY_FILE_REASON,
        "cut.csv.gz": "unreadable",
    }


def test_ingest_records_every_file_in_ledger_and_loads_valid_files(
    spark, inbox, tmp_path
):
    ingest = FlightIngest(spark, str(tmp_path))
    assert [ingest.load(inbox, files_per_load=6) for _ in range(2)] == [11, 0]
    assert_rows_equal(
        ingest.ledger.read().selectExpr(
            "file_name", "status", "split(reason, ':')[0]", "total_lines"
        ),
        [
            *((name, "loaded", None, 2) for name in VALID_FILE_NAMES),
            ("notes.gz", "ignored", "not named .csv", 2),
            ("dump.json", "ignored", "not named .csv", 1),
            ("cut.csv.gz", "ignored", "not named .csv; unreadable", 0),
            ("empty.csv", "refused", EMPTY_FILE_REASON, 0),
            ("wide.csv", "refused", NON_STANDARD_HEADER_REASON, 1),
        ],
    )
    assert_rows_equal(
        ingest.flights().select("file_name"), [(name,) for name in VALID_FILE_NAMES]
    )


def test_long_header_lines_are_not_collected_to_driver(spark, inbox):
    headers, _ = Inbox(spark, inbox).headers(
        ["dump.json", "wide.csv"], STANDARD_COLUMNS
    )
    assert headers["dump.json"].size == 30_000_000 and len(pickle.dumps(headers)) < 1000


def test_header_variants_are_read_in_single_scan(spark, tmp_path, capsys):
    header_variants = ["year,dest", "YEAR,Dest", '"year",dest,other']
    files = {
        f"{n}.csv": f"{header}\n{header}\nyear,dest\n7,JFK\n"
        for n, header in enumerate(header_variants)
    }
    flights_df = read_by_header(
        spark, write_input_files(tmp_path, files), columns=["year", "dest"]
    ).flights
    flights_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert_rows_equal(
        flights_df.drop("file_name"), [(7, "JFK")] * 3 + [(None, "dest")] * 2
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("\nAA,Alpha\nBB,Beta\n", [("AA", "Alpha"), ("BB", "Beta")]),
        ("a,b\n\t\n  \nAA,Alpha\n", [("\t", None), ("AA", "Alpha")]),
        ("a,b\na,b\nAA,Alpha\na,b", [("a", "b"), ("a", "b"), ("AA", "Alpha")]),
        ("", []),
    ],
)
def test_lookup_readers_skip_only_first_line_and_space_only_lines(
    spark, tmp_path, text, expected
):
    input_dir = write_input_files(tmp_path, {"lookup.csv": text})
    assert_rows_equal(read_carriers(spark, input_dir), expected)
    assert_rows_equal(
        read_airports(spark, input_dir).select("iata", "airport"), expected
    )


def test_lookup_readers_resolve_columns_by_name_or_reject_file(spark, tmp_path):
    files = {
        "turned.csv": 'Note,DESCRIPTION,Code\nx," two\r\nlines ",NA\nx,"",\n',
        "_SUCCESS": "",
    }
    files |= {
        "plain.csv": "code,description\nAA,Alpha\n",
        "keyless.csv": "description\nBeta\n",
    }
    scan = read_carriers_by_header(spark, write_input_files(tmp_path, files))
    assert_rows_equal(
        scan.rows, [("NA", " two\r\nlines "), (None, None), ("AA", "Alpha")]
    )
    assert scan.refused == {"keyless.csv": "no column code"}
    with pytest.raises(ValueError, match="no column iata, airport, city, state"):
        read_airports_by_header(spark, f"{tmp_path}/plain.csv").complete()


def test_extra_columns_propagate_to_edges_with_inferred_types(spark, tmp_path):
    files = {
        "flights/a/2008.csv": "UniqueCarrier,Dest,Seats,Fare.usd,Month\nAA,SFO,9,1.5,NA\n",
        "flights/b/2008.csv": "seats,dest,uniquecarrier\n3000000000,SFO,AA\n",
        "carriers.csv": "Description,Code\nAlpha,AA\n",
        "airports.csv": "state,city,country,airport,iata\nCA,Bay,US,Field,SFO\n",
    }
    input_dir = write_input_files(tmp_path, files)
    paths = (
        f"{input_dir}/{name}" for name in ("flights", "carriers.csv", "airports.csv")
    )
    edges_df = flight_edges(CsvInputs(*paths, further_columns=True).read(spark, 2008))
    selected_df = edges_df.select(
        "seats", "`fare.usd`", "month", "airline_name", "dst_city"
    )
    assert [dtype for _, dtype in selected_df.dtypes[:3]] == ["bigint", "double", "int"]
    assert_rows_equal(
        selected_df,
        [(9, 1.5, None, "Alpha", "Bay"), (3 * 10**9, None, None, "Alpha", "Bay")],
    )
    inferred_df = read_year(
        spark, input_dir, 2008, columns=["month"], infer_types=True
    ).flights
    assert collect_tuples(inferred_df.dropna()) == [("flights/a/2008.csv", "NA")]


def test_schema_inference_picks_narrowest_compatible_type(spark, tmp_path):
    header = 'a,"a ""b""",,a,e'
    lines = [header, "+1,2147483648, 7,NA,,surplus", header, '-2,"",1e3', 'x,x"x', "  "]
    files = {
        "good.csv": "\n".join(lines),
        "broken.csv": 'a"\n1\n',
        "blank.csv": "\n1\n",
    }
    assert_rows_equal(
        infer_file_schemas(spark, write_input_files(tmp_path, files)).drop("file_name"),
        [
            (1, "a", "int", 2),
            (2, 'a "b"', "bigint", 1),
            (3, None, "double", 2),
            (4, "a", "string", 1),
            (5, "e", "string", 0),
        ],
    )
