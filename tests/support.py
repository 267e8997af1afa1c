"""Helpers for building small test tables and comparing results."""

import itertools
import json
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from skylag import schema
from skylag.equivalent_sql import get_equivalent_sql
from skylag.operators.casts import normalize_flights
from skylag.sources.filesystem import Folder
from skylag.sources.tables import FlightTables

TABLE_COLUMNS = {
    "flights": schema.RAW_FLIGHTS,
    "carriers": schema.CARRIERS,
    "airports": schema.AIRPORTS,
    "flight_updates": schema.FLIGHT_UPDATES,
}

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

DUCKDB_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<struct<id:string,city:string>>": "STRUCT(id VARCHAR, city VARCHAR)[]",
    "array<struct<src:string,dst:string,flightnum:bigint,uniquecarrier:string>>": (
        "STRUCT(src VARCHAR, dst VARCHAR, flightnum BIGINT, uniquecarrier VARCHAR)[]"
    ),
}

# An on-time flight on Tuesday, 1 January 2008.
DEFAULT_FLIGHT = {
    "year": 2008,
    "month": 1,
    "dayofmonth": 1,
    "dayofweek": 2,
    "crsdeptime": 900,
    "uniquecarrier": "AA",
    "flightnum": 1,
    "tailnum": "N1",
    "crselapsedtime": 60,
    "arrdelay": 0,
    "depdelay": 0,
    "origin": "ORD",
    "dest": "SFO",
    "cancelled": 0,
    "diverted": 0,
}


def flight(**overrides):
    return DEFAULT_FLIGHT | overrides


def csv_line(**overrides):
    record = flight(**overrides)
    return ",".join(str(record.get(name, "")) for name in schema.RAW_FLIGHTS)


def update(update_id, **overrides):
    """Build an update record for ``DEFAULT_FLIGHT``, by default received as soon as reported."""
    timestamp = datetime(2008, 1, 2)
    metadata = {
        "update_id": update_id,
        "reported_at": timestamp,
        "received_at": timestamp,
        "change_kind": "U",
    }
    return DEFAULT_FLIGHT | metadata | overrides


def build_arrow_table(records, columns):
    """Build an Arrow table from dicts, using null for missing keys and ``str`` for string columns."""
    arrays = {}
    for name, sql_type in columns.items():
        values = [record.get(name) for record in records]
        if sql_type == "string":
            values = [None if value is None else str(value) for value in values]
        arrays[name] = pa.array(values, ARROW_TYPES[sql_type])
    return pa.table(arrays)


def frame(spark, rows, ddl):
    columns = dict(field.split() for field in ddl.split(","))
    return spark.createDataFrame(
        build_arrow_table([dict(zip(columns, row)) for row in rows], columns)
    )


def create_raw_flights_df(spark, records):
    return spark.createDataFrame(build_arrow_table(records, schema.RAW_FLIGHTS))


def typed_flights(spark, records):
    return normalize_flights(create_raw_flights_df(spark, records))


def create_test_tables(spark, records):
    """Return the flights with synthetic lookup tables, whose only duplicate key is airport TWO."""
    carriers = [
        {"code": code, "description": code.lower()} for code in ("AA", "BB", "CC")
    ]
    airports = [{"iata": code} for code in ("A", "B", "C", "D", "E", "X", "SFO")]
    airports += [
        {"iata": code, "city": "Chicago", "state": "IL"} for code in ("ORD", "MDW")
    ]
    airports += [{"iata": "TWO", "city": city} for city in ("East", "West")]
    return FlightTables(
        typed_flights(spark, records),
        spark.createDataFrame(build_arrow_table(carriers, schema.CARRIERS)),
        spark.createDataFrame(build_arrow_table(airports, schema.AIRPORTS)),
    )


def count_rows_on_disk(folder):
    """Count the rows in all Parquet files under a directory, including superseded files."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")
    )


def create_updates_df(spark, records):
    return spark.createDataFrame(build_arrow_table(records, schema.FLIGHT_UPDATES))


def write_tables(folder, **records):
    """Write each table as Parquet and return the directory. Omitted tables are written empty."""
    for table, columns in TABLE_COLUMNS.items():
        pq.write_table(
            build_arrow_table(records.get(table, []), columns),
            folder / f"{table}.parquet",
        )
    return str(folder)


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at_commit(commit_no):
    """Simulate a crash after the given commit writes its data but before its version file."""
    original_create = Folder.create
    commit_counter = itertools.count(1)

    def create_or_raise(*args):
        if next(commit_counter) == commit_no:
            raise Stopped
        original_create(*args)

    with mock.patch.object(Folder, "create", create_or_raise):
        yield


@contextmanager
def logged_tasks(spark, folder):
    """Yield a list that is populated on exit with the metrics of the tasks run in the block."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    task_metrics = []
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield task_metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_text().splitlines())
    task_metrics += [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]


def count_shuffle_records(task_metrics):
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def connect_database(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_rows_equal(df, expected):
    """Assert that the rows match, including duplicates, in any order and within float tolerance."""
    actual = sorted(map(_normalize_value, df.collect()), key=_sort_key)
    expected = sorted(map(_normalize_value, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(spark, query, data_dir):
    result = query(spark, data_dir)
    with connect_database(data_dir) as connection:
        expected = connection.sql(get_equivalent_sql(query))
        expected_types = list(zip(expected.columns, map(str, expected.types)))
        assert [
            (name, DUCKDB_TYPES[dtype]) for name, dtype in result.dtypes
        ] == expected_types
        assert_rows_equal(result, expected.fetchall())


def _normalize_value(value):
    """Recursively convert rows, structs and lists to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]
