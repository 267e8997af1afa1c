"""Test the command-line interface."""

import json
import re
from pathlib import Path

import pytest

from skylag.catalog import discover_queries
from skylag.cli import main
from tests.support import flight, write_tables


@pytest.fixture
def data(spark, tmp_path):
    carriers = [{"code": "AA", "description": "Alpha"}]
    return write_tables(
        tmp_path, flights=[flight(arrdelay=12), flight()], carriers=carriers
    )


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == set(discover_queries()) and all(descriptions.values())


def test_every_query_is_documented():
    text = (Path(__file__).parents[1] / "QUERIES.md").read_text("utf-8")
    assert set(re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE)) == set(
        discover_queries()
    )


def test_query_writes_requested_output_format(data, tmp_path):
    output = tmp_path / "result"
    main(
        [
            "query",
            "carrier_arrival_delay",
            "--data",
            data,
            f"--output={output}",
            "--format=json",
        ]
    )
    assert [json.loads(part.read_text()) for part in output.glob("*.json")] == [
        {"uniquecarrier": "AA", "airline_name": "Alpha", "average_arrival_delay": 12.0}
    ]


def test_fleet_report_writes_legs_and_report(data, tmp_path):
    main(["fleet-report", "--data", data, "--output", f"{tmp_path}/fleet"])
    assert {path.name for path in tmp_path.glob("fleet/*")} == {
        "fleet_legs",
        "fleet_report",
    }


def test_sql_can_query_late_arrivals_view(data, capsys):
    main(
        [
            "sql",
            "SELECT airline_name || '/' || week_day FROM late_arrivals",
            "--data",
            data,
        ]
    )
    assert capsys.readouterr().out.count("Alpha/Tuesday") == 1


@pytest.mark.parametrize(
    "arguments",
    [
        ["query", "no_such_query", "--data", "anywhere"],
        ["sql", "SELECT 1", "--data", "anywhere", "--option", "no-value"],
        ["stream", "services", "--inbox", "anywhere", "--table", "anywhere"],
    ],
)
def test_invalid_arguments_fail_fast(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
