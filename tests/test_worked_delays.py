"""Boundary tests for the delay and data quality analyses, with hand-computed expected results."""

from datetime import date

from skylag.delays import airports, carriers, routes
from skylag.delays.correlation import compute_delay_correlations
from skylag.quality import audits
from skylag.quality.record_checks import validate_records
from skylag.schema import DELAY_CAUSES, RAW_FLIGHTS
from skylag.sources.sinks import Publisher
from tests.support import (
    assert_rows_equal,
    flight,
    create_raw_flights_df,
    create_test_tables,
    typed_flights,
)


def test_monthly_profiles_cover_origin_and_dest_for_each_delay_metric(spark):
    records = [
        flight(arrdelay=10, depdelay=-3),
        flight(arrdelay=20, depdelay=4, origin=None),
    ]
    records += [flight(month=2), flight(uniquecarrier="ZZ", arrdelay=9)]
    tables = create_test_tables(spark, records)
    assert_rows_equal(
        airports.compute_monthly_profiles(tables.flights, tables.carriers),
        [("origin", "ORD", 1, 1, 10.0, 0, None), ("dest", "SFO", 1, 2, 15.0, 1, 4.0)],
    )


def test_best_month_breaks_ties_by_earliest_month(spark):
    delays = [(5, 6), (3, 4), (3, 8), (3, -50), (13, 1), (1, 7)]
    tables = create_test_tables(
        spark, [flight(month=month, arrdelay=delay) for month, delay in delays]
    )
    best_months_df = airports.find_best_months(tables.flights, tables.carriers)
    assert_rows_equal(best_months_df, [("SFO", "arrdelay", 3, "Mar", 6.0, 2)])


def test_rollup_averages_over_flights_and_separates_null_state_from_total(spark):
    delays = [("ORD", 10), ("ORD", 20), ("MDW", 60), ("X", 2), ("unlisted", 99)]
    tables = create_test_tables(
        spark, [flight(dest=dest, arrdelay=delay) for dest, delay in delays]
    )
    assert_rows_equal(
        airports.compute_regional_rollup(tables),
        [
            ("airport", "IL", "Chicago", "ORD", 2, 15.0),
            ("airport", "IL", "Chicago", "MDW", 1, 60.0),
            ("city", "IL", "Chicago", None, 3, 30.0),
            ("state", "IL", None, None, 3, 30.0),
            ("airport", None, None, "X", 1, 2.0),
            ("city", None, None, None, 1, 2.0),
            ("state", None, None, None, 1, 2.0),
            ("all", None, None, None, 4, 23.0),
        ],
    )


def test_hour_bucket_ends_at_minute_59(spark):
    departures = [(2300, 0), (2359, 8), (2360, 9), (2400, 9), (0, -1), (2330, "NA")]
    records = [flight(crsdeptime=time, depdelay=delay) for time, delay in departures]
    assert_rows_equal(
        airports.compute_weekly_pattern(
            typed_flights(spark, [*records, flight(dayofweek=8)])
        ),
        [
            ("ORD", 2, "Tuesday", 23, 2, 0.5, 8.0),
            ("ORD", 2, "Tuesday", 0, 1, 0.0, None),
        ],
    )


def test_disruption_baseline_uses_28_day_lookback(spark):
    delays = [(1, 15), (1, -9), (29, 15), (30, 29)]
    records = [flight(dayofmonth=day, depdelay=delay) for day, delay in delays]
    assert_rows_equal(
        airports.flag_disruption_days(typed_flights(spark, records)).drop("origin"),
        [
            (date(2008, 1, 1), 2, 7.5, None, False),
            (date(2008, 1, 29), 1, 15.0, 7.5, True),
            (date(2008, 1, 30), 1, 29.0, 15.0, False),
        ],
    )


def test_delay_correlation_detects_one_day_lag(spark):
    delays_by_origin = {
        "A": [0, 10, 0, 10],
        "B": [-5, 0, 30, 0],
        "C": [7, 7, 7],
        "unlisted": [1, 2, 3, 4],
    }
    records = [
        flight(origin=origin, dayofmonth=day, depdelay=delay)
        for origin, delays in delays_by_origin.items()
        for day, delay in enumerate(delays, 1)
    ]
    tables = create_test_tables(spark, records)
    correlations_df = compute_delay_correlations(
        tables.flights, tables.airports, min_days=3, block_size=1
    )
    assert_rows_equal(
        correlations_df.filter("src = 'A'").drop("src"),
        [("B", 0, 4, -(3**-0.5)), ("B", 1, 3, 1.0), ("C", 0, 3, None)],
    )


def test_carrier_ranking_breaks_ties_by_code(spark):
    delays = [("BB", 4), ("BB", 8), ("AA", 6), ("AA", 0), ("CC", 5)]
    tables = create_test_tables(
        spark, [flight(uniquecarrier=c, arrdelay=delay) for c, delay in delays]
    )
    assert_rows_equal(
        carriers.rank_carriers_per_airport(tables.flights, tables.carriers).drop(
            "dest", "airline_name"
        ),
        [(1, "CC", 1, 5.0), (2, "AA", 1, 6.0), (3, "BB", 2, 6.0)],
    )


def test_year_over_year_is_null_when_prior_year_is_missing(spark):
    delays = [(2005, 4), (2006, 6), (2008, 9)]
    records = [flight(year=year, arrdelay=delay) for year, delay in delays]
    assert_rows_equal(
        carriers.compare_year_over_year(typed_flights(spark, records)).drop(
            "uniquecarrier", "month"
        ),
        [
            (2005, 1, 4.0, None, None),
            (2006, 1, 6.0, 4.0, 1.5),
            (2008, 1, 9.0, None, None),
        ],
    )


def test_competitors_are_other_carriers_in_same_market(spark):
    delays = [("AA", 1, 10), ("AA", 1, -4), ("BB", 1, 30)]
    delays += [("AA", 2, 3), ("CC", 2, 0), ("AA", 3, 99)]
    records = [
        flight(uniquecarrier=c, month=month, arrdelay=delay)
        for c, month, delay in delays
    ]
    assert_rows_equal(
        carriers.compare_with_competitors(typed_flights(spark, records)),
        [("AA", 3, 3.0, 20.0), ("BB", 1, 30.0, 3.0), ("CC", 1, 0.0, 3.0)],
    )


def test_cause_shares_include_only_positive_delays(spark):
    records = [
        flight(carrierdelay=10, nasdelay=5),
        flight(carrierdelay=5, weatherdelay=-5),
    ]
    assert_rows_equal(
        carriers.compute_cause_shares(typed_flights(spark, records)),
        [
            ("AA", 2008, "carrierdelay", 2, 15, 0.75),
            ("AA", 2008, "nasdelay", 1, 5, 0.25),
        ],
    )


def test_cancellation_code_counts_only_for_cancelled_flights(spark):
    cases = [(1, "B", 0), (1, "b", 0), (1, None, 0), (0, "A", 1), (None, "A", 2)]
    records = [
        flight(cancelled=c, cancellationcode=code, diverted=d) for c, code, d in cases
    ]
    expected = [("AA", 2008, 1, 5, 3, 1, 0.6, 0, 1, 0, 0, 2)]
    assert_rows_equal(
        carriers.summarize_cancellations(typed_flights(spark, records)), expected
    )


def test_worst_routes_keep_top_k_per_year_and_break_ties_by_code(spark):
    delays = [(2008, "C", 9), (2008, "B", 9), (2008, "D", 20), (2007, "C", 1)]
    tables = create_test_tables(
        spark, [flight(year=y, dest=dest, arrdelay=d) for y, dest, d in delays]
    )
    worst_routes_df = routes.find_worst_routes_per_origin(tables, k=2).select(
        "year", "position", "dst"
    )
    assert_rows_equal(worst_routes_df, [(2008, 1, "D"), (2008, 2, "B"), (2007, 1, "C")])


def test_15_minute_delay_is_significant_and_zero_is_on_time(spark):
    records = [flight(arrdelay=delay) for delay in (-9, 0, 14, 15, "NA")]
    likelihood_df = routes.compute_delay_likelihood(typed_flights(spark, records))
    assert_rows_equal(likelihood_df, [("ORD", "SFO", 4, 0.5, 0.25, 5.0, 14.5)])


def test_profile_classifies_values_as_null_na_numeric_or_invalid(spark):
    raw_values = [None, " NA ", "na", "", "-12.7", " 2147483647", "2147483648"]
    profile_df = audits.profile_number_cells(
        create_raw_flights_df(spark, [flight(arrdelay=v) for v in raw_values])
    )
    expected = [
        ("arrdelay", 1, 1, 2, 3, -12, 2**31 - 1),
        ("nasdelay", 7, 0, 0, 0, None, None),
    ]
    assert_rows_equal(
        profile_df.filter("column_name IN ('arrdelay', 'nasdelay')"), expected
    )


def test_deduplication_compares_raw_string_values(spark):
    raw_df = create_raw_flights_df(
        spark, [flight(month=month) for month in ("1", "01", "1")]
    )
    counts_df = audits.deduplicate_with_counts(raw_df).select("month", "copies")
    assert_rows_equal(counts_df, [("1", 2), ("01", 1)])


def test_lookup_audit_reports_unmatched_and_ambiguous_codes(spark):
    records = [
        flight(origin="TWO", dest="TWO"),
        flight(dest="TWO"),
        flight(uniquecarrier=None),
    ]
    assert_rows_equal(
        audits.audit_lookup_codes(
            create_test_tables(spark, [*records, flight(origin="ord")])
        ),
        [
            ("origin", "TWO", 2, 1),
            ("dest", "TWO", 2, 2),
            ("origin", "ord", 0, 1),
            ("uniquecarrier", None, 0, 1),
        ],
    )


def test_quarantine_preserves_raw_values_of_invalid_records(spark, tmp_path):
    causes = dict.fromkeys(DELAY_CAUSES, 3)
    invalid_cases = [
        (flight(month="02", dayofmonth=30), ["bad_date"]),
        (flight(dayofweek=None, actualelapsedtime=61), ["bad_weekday", "bad_elapsed"]),
        (flight(arrdelay=" 16", **causes), ["bad_causes"]),
    ]
    valid_records = [
        flight(arrdelay=15, actualelapsedtime=75, **causes),
        flight(arrdelay=14, **causes),
    ]
    raw_df = create_raw_flights_df(
        spark, [*(record for record, _ in invalid_cases), *valid_records]
    )
    assert_rows_equal(
        validate_records(raw_df, Publisher(str(tmp_path))), [("AA", 5, 1, 1, 1, 1, 3)]
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert quarantine_df.columns == [*RAW_FLIGHTS, "failed_checks"]
    assert_rows_equal(
        quarantine_df,
        [(*row, checks) for row, (_, checks) in zip(raw_df.collect(), invalid_cases)],
    )
