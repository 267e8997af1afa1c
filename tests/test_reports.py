"""Test both report jobs and the delay cube on sixteen flights with known expected results."""

import pytest

from skylag.cli import main
from skylag.delays.study import DelayCube
from skylag.jobs.delay_report import run_delay_report
from skylag.jobs.inputs import CsvInputs
from skylag.jobs.network_report import run_network_report
from skylag.network.connections import ServiceNetwork
from skylag.sources.sinks import Publisher
from tests.support import assert_rows_equal, collect_tuples

# All flights, airlines and airports are synthetic. ZZ, XXX and YYY are missing from the lookups.
HEADER = "Year,Month,DayOfWeek,UniqueCarrier,FlightNum,Origin,Dest,ArrDelay,DepDelay\n"
INPUT_FILES = {
    "flights/2007.csv": HEADER + "2007,1,1,AA,1,ORD,SFO,30,-5\n",
    "flights/2008.csv": HEADER
    + """\
2008,1,1,AA,1,ORD,SFO,10,20
2008,2,7,AA,2,ORD,SFO,-8,4
2008,2,7,BB,3,MDW,SFO,NA,15
2008,3,7,AA,4,MDW,SFO,50,0
2008,1,2,BB,5,SFO,RNO,5,7
2008,2,2,BB,5,SFO,RNO,15,-2
2008,1,2,BB,6,SFO,ORD,40,35
2008,2,4,AA,7,RNO,SJC,0,0
2008,2,4,AA,8,SJC,STL,NA,NA
2008,3,5,BB,9,RNO,JFK,12,6
2008,1,6,BB,10,JFK,BOS,18,-1
2008,3,6,AA,11,BOS,STL,3,9
2008,1,1,ZZ,12,ORD,RNO,99,99
2008,1,1,AA,13,SFO,XXX,71,70
2008,1,3,AA,14,YYY,ORD,25,45
""",
    "carriers.csv": 'Code,Description\nAA,Alpha\nBB,"Beta, Inc."\nCC,Gamma\n',
    "airports.csv": """\
iata,airport,city,state
SFO,Bay Field,San Francisco,CA
ORD,North Field,Chicago,IL
MDW,South Field,Chicago,IL
RNO,Lake Field,Reno,NV
SJC,Valley Field,San Jose,CA
STL,River Field,St Louis,MO
JFK,Island Field,New York,NY
BOS,Harbor Field,Boston,MA
QQQ,"W. ""Bud"" Field",NA,NA
""",
}

EXPECTED_DELAY_RESULTS = {
    "sfo_monthly_arrival_delay": [(1, "Jan", 20.0), (3, "Mar", 50.0)],
    "sfo_monthly_departure_delay": [(1, "Jan", 20.0), (2, "Feb", 9.5)],
    "ord_monthly_departure_delay": [(1, "Jan", 40.0)],
    "sfo_weekday_arrival_delay": [(1, "Monday", 20.0), (7, "Sunday", 50.0)],
    "carrier_arrival_delay": [("AA", "Alpha", 31.5), ("BB", "Beta, Inc.", 18.0)],
    "sfo_carrier_ranking": [(1, "AA", "Alpha", 1.0), (2, "BB", "Beta, Inc.", None)],
    "east_coast_departure_delay": [(3, "Mar", 6.0)],
    "east_coast_arrival_delay": [(1, "Jan", 18.0), (3, "Mar", 12.0)],
    "carrier_city_pair_delay": [
        ("Alpha", "Boston", "St Louis", 3.0),
        ("Beta, Inc.", "San Francisco", "Reno", 10.0),
        ("Beta, Inc.", "Reno", "New York", 12.0),
        ("Beta, Inc.", "New York", "Boston", 18.0),
        ("Alpha", "Chicago", "San Francisco", 30.0),
        ("Beta, Inc.", "San Francisco", "Chicago", 40.0),
    ],
}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    (input_dir / "flights").mkdir()
    for name, text in INPUT_FILES.items():
        (input_dir / name).write_text(text)
    return CsvInputs(
        f"{input_dir}/flights", f"{input_dir}/carriers.csv", f"{input_dir}/airports.csv"
    )


def test_delay_report(spark, inputs, tmp_path):
    report_df = run_delay_report(spark, inputs, Publisher(str(tmp_path)))
    for name, expected in EXPECTED_DELAY_RESULTS.items():
        assert (
            collect_tuples(spark.read.parquet(str(tmp_path / name))) == expected
        ), name
    assert collect_tuples(report_df.drop("title")) == [
        (1, 1, "Jan", 18.0),
        (1, 2, "Mar", 12.0),
        (2, 1, "Mar", 6.0),
        (3, 1, "AA", 1.0),
        (4, 1, "AA", 31.5),
        (4, 2, "BB", 18.0),
        (5, 1, "Monday", 20.0),
        (5, 2, "Sunday", 50.0),
        (6, 1, "Jan", 40.0),
    ]


def test_network_report_runs_from_cli(spark, inputs, tmp_path):
    input_args = [
        f"--{name}={getattr(inputs, name)}"
        for name in ("flights", "carriers", "airports")
    ]
    main(["network-report", *input_args, "--year", "2008", "--output", str(tmp_path)])

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    assert collect_tuples(read_output("sfo_most_delayed_routes")) == [
        (1, "SFO", "ORD", "Chicago", 40.0),
        (2, "SFO", "RNO", "Reno", 10.0),
    ]
    assert_rows_equal(
        read_output("connections_ord_rno"),
        [(2, "ORD>SFO>RNO", "AA:1>BB:5"), (2, "ORD>SFO>RNO", "AA:2>BB:5")],
    )
    assert collect_tuples(read_output("connections_rno_stl_avoid_sjc")) == [
        (3, "RNO>JFK>BOS>STL", "BB:9>BB:10>AA:11")
    ]
    expected_ranks = {
        "SJC": 1.791981,
        "STL": 1.695787,
        "SFO": 1.590301,
        "RNO": 1.219479,
        "ORD": 0.805320,
    }
    expected_ranks |= {
        "BOS": 0.723648,
        "JFK": 0.391161,
        "MDW": 0.391161,
        "QQQ": 0.391161,
    }
    assert [row.id for row in read_output("most_connected_airports").collect()] == list(
        expected_ranks
    )
    chart_rows = [
        (row.category, round(row.value, 6))
        for row in read_output("network_report").collect()
    ]
    assert chart_rows == [*expected_ranks.items(), ("ORD", 40.0), ("RNO", 10.0)]


def test_reports_fail_fast_on_missing_input_or_existing_output(spark, inputs, tmp_path):
    with pytest.raises(FileNotFoundError, match="1999.csv"):
        run_network_report(spark, inputs, 1999, Publisher(str(tmp_path)))
    (tmp_path / "delay_report").mkdir()
    with pytest.raises(FileExistsError):
        run_delay_report(spark, inputs, Publisher(str(tmp_path)))
    assert [path.name for path in tmp_path.iterdir()] == ["delay_report"]


def test_delay_cube_supports_custom_role_measure_and_threshold(spark, inputs):
    tables = inputs.read(spark)
    cube = DelayCube.of(tables.flights, tables.carriers)
    assert collect_tuples(cube.at("SFO", role="origin").by_month("depdelay")) == [
        (1, "Jan", 112 / 3)
    ]
    assert collect_tuples(cube.at("SFO").carrier_ranking("arrdelay")) == [
        (1, "AA", "Alpha", 30.0)
    ]
    threshold_cube = DelayCube.of(
        tables.flights, tables.carriers, threshold=15
    ).condensed()
    assert collect_tuples(threshold_cube.at("SFO").by_month("arrdelay")) == [
        (1, "Jan", 30.0),
        (3, "Mar", 50.0),
    ]
    with pytest.raises(ValueError, match="arrdelay"):
        cube.by_month("distance")


def test_itinerary_records_contain_airport_and_service_structs(spark, inputs):
    itineraries_df = ServiceNetwork.of(inputs.read(spark, 2008)).itinerary_records(
        "RNO", "STL"
    )
    assert [row.asDict(recursive=True) for row in itineraries_df.collect()] == [
        {
            "from": {"id": "RNO", "city": "Reno"},
            "e0": {"src": "RNO", "dst": "SJC", "flightnum": 7, "uniquecarrier": "AA"},
            "v1": {"id": "SJC", "city": "San Jose"},
            "e1": {"src": "SJC", "dst": "STL", "flightnum": 8, "uniquecarrier": "AA"},
            "to": {"id": "STL", "city": "St Louis"},
        }
    ]
    assert itineraries_df.columns == ["from", "e0", "v1", "e1", "to"]
