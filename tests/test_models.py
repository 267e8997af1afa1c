"""Test the models against reference computations and on held-out years."""

import numpy as np
import pytest

from skylag.equivalent_sql import add_shared_ctes
from skylag.models import queries
from skylag.models.forecast import backtest_late_shares
from skylag.models.lateness import LatenessModel, backtest_lateness
from skylag.models.regression import fit_arrival_delay_models
from skylag.models.seasons import cluster_season_profiles
from tests.support import assert_rows_equal, connect_database, flight, typed_flights


def arrivals(data_dir):
    sql = """SELECT * REPLACE (whole_number(taxiout) AS taxiout,
                                     whole_number(distance) AS distance),
                          floor(crsdeptime / 100) AS hour, arrdelay > 0 AS late
                   FROM typed_flights WHERE arrdelay IS NOT NULL"""
    return connect_database(data_dir).sql(add_shared_ctes(sql)).df()


def test_classifier_beats_hourly_baseline_on_held_out_years(spark, sample_dir):
    flights = arrivals(sample_dir).dropna(subset="year")
    train = flights[flights.year < 2008]
    holdout = flights[flights.year >= 2008]
    baseline = holdout.hour.map(train.groupby("hour").late.mean()).fillna(
        train.late.mean()
    )
    predictions = queries.late_arrival_classifier(spark, sample_dir).toPandas()
    assert (len(predictions), predictions.is_late.sum()) == (
        len(holdout),
        holdout.late.sum(),
    )
    brier_score = ((predictions.probability - predictions.is_late) ** 2).mean()
    assert brier_score < ((baseline - holdout.late) ** 2).mean()


def test_classifier_scores_unseen_values_without_target_leakage(spark, tmp_path):
    train = [flight(year=2007, arrdelay=9), flight(year=2007, crsdeptime=600)] * 200
    holdout = [flight(flightnum=1, arrdelay=500, depdelay=500), flight(flightnum=2)]
    holdout += [
        flight(flightnum=3, crsdeptime=600),
        flight(flightnum=4, dest="NEW", month="NA"),
    ]
    holdout += [{"year": 2009, "flightnum": 5, "arrdelay": 0}]
    predictions_df = backtest_lateness(
        typed_flights(spark, train + holdout), 2008, str(tmp_path / "model")
    )
    probabilities = dict(predictions_df.select("flightnum", "probability").collect())
    assert len(probabilities) == 5 and all(
        0 < value < 1 for value in probabilities.values()
    )
    assert probabilities[1] == probabilities[2] > 0.5 > probabilities[3]


def test_fits_separate_effect_per_airport_at_high_cardinality(spark):
    flights_df = spark.range(6000 * 20).selectExpr(
        "900 AS crsdeptime",
        "1 AS month",
        "1 AS dayofweek",
        "'AA' AS uniquecarrier",
        "string(id % 6000) AS origin",
        "'SFO' AS dest",
        "int(id % 2) AS arrdelay",
    )
    effects = (
        LatenessModel.train(flights_df).effects.where("origin IS NOT NULL").collect()
    )
    # At the optimum, 30 * effect = 20 / (1 + exp(effect)) for an airport that is always late.
    expected = {
        str(airport_id): 0.28599 * (-1) ** (airport_id + 1)
        for airport_id in range(6000)
    }
    assert {row.origin: row.effect for row in effects} == pytest.approx(
        expected, abs=1e-3
    )


def test_training_raises_when_not_converged(spark):
    records = [
        flight(crsdeptime=100 * (n % 7), arrdelay=n % 3 * (n % 7)) for n in range(300)
    ]
    with pytest.raises(RuntimeError, match="not converged"):
        LatenessModel.train(typed_flights(spark, records), max_passes=1)


def test_regressions_match_numpy(spark, sample_dir):
    predictors = ["depdelay", "taxiout", "distance"]
    expected = {}
    for carrier, rows in (
        arrivals(sample_dir).dropna(subset=predictors).groupby("uniquecarrier")
    ):
        if len(rows) >= 30:
            design_matrix = np.column_stack(
                [np.ones(len(rows)), rows[predictors].to_numpy(float)]
            )
            coefficients, rss, *_ = np.linalg.lstsq(
                design_matrix, rows.arrdelay.to_numpy(float)
            )
            expected[carrier] = (len(rows), *coefficients, (rss[0] / len(rows)) ** 0.5)
    fits = queries.arrival_delay_regression(spark, sample_dir).collect()
    assert {row[0]: pytest.approx(row[1:]) for row in fits} == expected


def test_regressions_are_exact_for_extreme_values_and_null_when_rank_deficient(spark):
    def make_record(carrier, depdelay, taxiout, distance):
        predictors = {"depdelay": depdelay, "taxiout": taxiout, "distance": distance}
        return flight(
            uniquecarrier=carrier, arrdelay=depdelay - 2 * taxiout + 3, **predictors
        )

    max_value = 2**31 - 9
    records = [
        make_record("HUGE", max_value - n, n * n % 7, -max_value + n**3)
        for n in range(40)
    ]
    records += [
        make_record("COLLINEAR", n, n * n, 3 * n + 7 * n * n) for n in range(30)
    ]
    records += [make_record("ONE ROUTE", n, n * n, 500) for n in range(30)]
    records += [make_record("FEW", n, n * n, n**3) for n in range(29)] + [
        make_record("FEW", 1, 1, "NA")
    ]
    assert_rows_equal(
        fit_arrival_delay_models(typed_flights(spark, records)),
        [
            ("HUGE", 40, 3.0, 1.0, -2.0, 0.0, 0.0),
            ("COLLINEAR", 30, *[None] * 5),
            ("ONE ROUTE", 30, *[None] * 5),
        ],
    )


def test_airports_are_assigned_to_nearest_centroid(spark, sample_dir):
    flights = arrivals(sample_dir).dropna(subset="month").query("1 <= month <= 12")
    late_shares = flights.groupby(["dest", "month"]).late.mean().unstack().dropna()
    profiles = late_shares.sub(late_shares.mean(axis=1), axis=0)
    result = queries.airport_season_clusters(spark, sample_dir).toPandas()
    result = result.set_index("dest").sort_index()
    assert result.peak_month.to_dict() == late_shares.idxmax(axis=1).to_dict()
    assert list(result.cluster_no.unique()) == [1, 2, 3, 4]
    centroids = profiles.groupby(result.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), result.cluster_no - 1]
    assert result.centre_distance.to_numpy() == pytest.approx(assigned_distances)
    assert assigned_distances == pytest.approx(distances.min(axis=1))


def test_identical_profiles_share_cluster_and_reduce_cluster_count(spark):
    def make_year_of_flights(dest, late_count_fn):
        return [
            flight(dest=dest, month=month, arrdelay=int(index < late_count_fn(month)))
            for month in range(1, 13)
            for index in range(10)
        ]

    records = make_year_of_flights("FLAT", lambda month: 1) + make_year_of_flights(
        "HIGH", lambda month: 7
    )
    records += make_year_of_flights("JULY", lambda month: 9 if month == 7 else 0) + [
        flight(dest="RARE")
    ]
    expected = [("FLAT", 1, 1, 0.0), ("HIGH", 1, 1, 0.0), ("JULY", 7, 2, 0.0)]
    assert_rows_equal(cluster_season_profiles(typed_flights(spark, records)), expected)


def test_forecast_beats_shrinkage_baseline_on_held_out_years(spark, sample_dir):
    flights = arrivals(sample_dir).dropna(subset=["dest", "year", "month"])
    train = flights.query("1 <= month <= 12 and year < 2008")
    history = train.groupby(["dest", "month"]).late.agg(["sum", "count"])
    result = queries.airport_delay_forecast(spark, sample_dir).toPandas()
    result = result.join(history, on=["dest", "month"]).fillna({"sum": 0, "count": 0})
    baseline = (result["sum"] + 100 * train.late.mean()) / (result["count"] + 100)

    def weighted_squared_error(forecast):
        return (result.flights * (forecast - result.actual_share) ** 2).sum()

    holdout_groups = flights.query("1 <= month <= 12 and year >= 2008").groupby(
        ["dest", "year", "month"]
    )
    actual = result.set_index(["dest", "year", "month"]).actual_share
    assert actual.to_dict() == pytest.approx(holdout_groups.late.mean().to_dict())
    assert result.forecast_share.between(0, 1).all()
    assert weighted_squared_error(result.forecast_share) < weighted_squared_error(
        baseline
    )


def test_forecast_defaults_to_one_half_without_history(spark):
    forecast_df = backtest_late_shares(typed_flights(spark, [flight(arrdelay=1)]), 2008)
    assert_rows_equal(forecast_df, [("SFO", 2008, 1, 1, 1.0, 0.5)])
