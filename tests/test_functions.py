"""Test column expressions against pure Python references. The malformed values are synthetic."""

import csv
import io
import itertools
import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from skylag.functions.calendar import (
    flight_date,
    is_valid_time,
    minute_of_day,
    month_label,
    weekday_label,
)
from skylag.functions.csv_lines import is_well_quoted, split_fields
from skylag.functions.numbers import try_parse_double, try_parse_integer
from tests.support import frame


def evaluate_expression(spark, values, sql_type, expression):
    df = frame(spark, [(value,) for value in values], f"cell {sql_type}")
    return dict(df.select("cell", expression).collect())


def whole_number(text, bits):
    match = re.fullmatch(r" *([+-]?[0-9]+)([.][0-9]*)? *", text)
    if match and -(2 ** (bits - 1)) <= int(match[1]) < 2 ** (bits - 1):
        return int(match[1])
    return None


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("sql_type", "bits"), [("int", 32), ("bigint", 64)])
def test_try_parse_integer_matches_reference_parser(
    spark, setting, ansi, sql_type, bits
):
    setting("spark.sql.ansi.enabled", ansi)
    alphabet = "07+-. \t\ne"
    values = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    boundaries = [
        sign * 2**power + offset
        for sign in (1, -1)
        for power in (31, 63)
        for offset in (-1, 0)
    ]
    values += [
        f"{boundary}{suffix}" for boundary in boundaries for suffix in ("", ".9")
    ]
    values += [
        "NA",
        "9 min",
        "１２",
        "−5",
        "0" * 40 + "12",
        "-12.7",
        "1.2.3",
        "1,000",
        "7\x00",
    ]
    actual = evaluate_expression(
        spark, values, "string", try_parse_integer("cell", sql_type)
    )
    assert actual == {value: whole_number(value, bits) for value in values}


def test_try_parse_double_accepts_only_decimal_numbers(spark):
    expected = {"-84.03": -84.03, " 7 ": 7.0, ".5": 0.5, "5.": 5.0, "1e2": 100.0}
    expected |= dict.fromkeys(["NA", "NaN", "Infinity", "1f", "0x10", "", ".", None])
    assert (
        evaluate_expression(spark, expected, "string", try_parse_double("cell"))
        == expected
    )


def test_month_and_weekday_labels_are_null_when_out_of_range(spark):
    months = {
        1: "Jan",
        12: "Dec",
        0: None,
        -1: None,
        13: None,
        -(2**31): None,
        None: None,
    }
    assert evaluate_expression(spark, months, "int", month_label("cell")) == months
    weekdays = {1: "Monday", 7: "Sunday", 0: None, 8: None, None: None}
    assert (
        evaluate_expression(spark, weekdays, "int", weekday_label("cell")) == weekdays
    )


def test_flight_date_is_null_for_invalid_dates(spark):
    def try_make_date(*parts):
        try:
            return date(*parts)
        except (TypeError, ValueError):
            return None

    years = [None, 0, 1, 1900, 2000, 2007, 2008, 9999, 10000]
    parts = list(
        itertools.product(years, [None, *range(14)], [None, 0, 1, *range(28, 33)])
    )
    df = frame(spark, parts, "year int, month int, dayofmonth int").select(
        "*", flight_date()
    )
    assert {row[:3]: row[3] for row in df.collect()} == {
        ymd: try_make_date(*ymd) for ymd in parts
    }


def test_valid_hhmm_times_convert_to_minute_of_day(spark):
    expected = {
        0: 0,
        59: 59,
        100: 60,
        2359: 1439,
        60: None,
        2400: None,
        -1: None,
        None: None,
    }
    minute_expr = F.when(is_valid_time("cell"), minute_of_day("cell"))
    assert evaluate_expression(spark, expected, "int", minute_expr) == expected


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_fields_round_trips_csv_writer_output(spark, quoting):
    rng = random.Random(0)
    expected = {}
    for _ in range(2000):
        fields = [
            "".join(rng.choices('a", \\$é', k=rng.randrange(4))) for _ in range(4)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = fields
    split_expr = F.when(is_well_quoted(F.col("cell")), split_fields(F.col("cell"), 4))
    assert evaluate_expression(spark, expected, "string", split_expr) == expected


def test_detects_malformed_quoting(spark):
    malformed = ['a,"b', 'a"b,c', '"a"b,c', ' "a",b', '"a""', '"']
    assert not any(
        evaluate_expression(
            spark, malformed, "string", is_well_quoted(F.col("cell"))
        ).values()
    )


def test_split_fields_handles_very_long_lines(spark):
    expected = {'"x",' * 200_000: 4, '"' + '""' * 200_000 + '",b': 2}
    field_count = F.when(
        is_well_quoted(F.col("cell")), F.size(split_fields(F.col("cell"), 3))
    )
    assert evaluate_expression(spark, expected, "string", field_count) == expected
