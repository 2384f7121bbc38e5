"""Tests that approximate metrics stay within their error bounds and that calibration fits are optimal."""

import numpy as np
import pandas as pd
import pytest

from cabcast.plans import (
    estimates,
    estimates_sql,
    evaluation,
    evaluation_sql,
    inputs_sql,
)
from tests.brute_force import solve_newton, pairwise_auc, pool_adjacent_violators
from tests.comparing import assert_same_rows, run_sql, values
from tests.records import make_later_trip, term, write_tables


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_auc_within_bounds(spark, data_dir):
    exact_by_month = {
        record["file_month"]: record
        for record in run_sql(data_dir, estimates_sql.MONTHLY_ROC_AUC).to_pylist()
    }
    for row in estimates.approx_roc_auc(spark, data_dir).collect():
        exact = exact_by_month.pop(row.file_month)
        assert (row.trips, row.long_trips) == (exact["trips"], exact["long_trips"])
        if exact["roc_auc"] is None:
            assert {row.roc_auc, row.auc_low, row.auc_high} == {None}
        else:
            assert row.auc_low - 1e-9 <= exact["roc_auc"] <= row.auc_high + 1e-9
            assert (
                0
                <= row.auc_low
                <= row.roc_auc
                <= row.auc_high
                <= min(1, row.auc_low + 0.004)
            )
    assert not exact_by_month


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    trips = run_sql(data_dir, inputs_sql.ALL_CLEAN_TRIPS).to_pandas()
    groups = {
        (month, int(zone)): rows
        for (month, zone), rows in trips.groupby(["file_month", "pulocationid"])
    }
    groups |= {(month, None): rows for month, rows in trips.groupby("file_month")}
    result = estimates.approx_trip_quantiles(spark, data_dir).collect()
    assert len({row[:3] for row in result}) == len(result) == 2 * len(groups)
    for row in result:
        observations = groups[row.file_month, row.pulocationid][row.measure].to_numpy()
        assert row.trips == len(observations)
        assert observations.min() <= row.p50 <= row.p90 <= row.p99 <= observations.max()
        for name, quantile in estimates.QUANTILES.items():
            assert (observations < row[name]).sum() <= (
                quantile + 0.001
            ) * row.trips + 1
            assert (observations <= row[name]).sum() >= (
                quantile - 0.001
            ) * row.trips - 1


def test_auc_bounds_contain_exact_value(spark, data_dir):
    assert_auc_within_bounds(spark, data_dir)


def test_auc_bounds_stay_tight_for_nearly_equal_scores(spark, tmp_path):
    near_zero_terms = [term("trip_distance", coefficient=2e-8, center=0.0, spread=1.0)]
    trips = [
        make_later_trip(seconds=600 * (1 + miles % 7), trip_distance=miles)
        for miles in range(1, 60)
    ]
    assert_auc_within_bounds(
        spark, write_tables(tmp_path, later_trips=trips, model_terms=near_zero_terms)
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_auc_is_within_tolerance_for_each_label_cutoff(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    trips = run_sql(data_dir, inputs_sql.SCORED_LATER_TRIPS).to_pandas()
    result = (
        evaluation.label_cutoff_review(spark, data_dir).orderBy("cutoff_min").collect()
    )
    assert [row.cutoff_min for row in result] == [15, 20, 30, 45, 60]
    for row in result:
        labels = trips.trip_duration_min >= row.cutoff_min
        assert (row.trips, row.long_trips, row.long_trip_rate) == (
            len(trips),
            labels.sum(),
            labels.mean(),
        )
        assert row.roc_auc == pytest.approx(
            pairwise_auc(labels, trips.score), abs=0.001
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    estimated = (
        estimates.approx_route_coverage(spark, data_dir)
        .orderBy("pickup_date")
        .toArrow()
        .to_pandas()
    )
    exact = run_sql(
        data_dir, f"{estimates_sql.ROUTE_COVERAGE} ORDER BY pickup_date"
    ).to_pandas()
    pd.testing.assert_frame_equal(estimated.iloc[:, :2], exact.iloc[:, :2])
    np.testing.assert_allclose(estimated.iloc[:, 2:], exact.iloc[:, 2:], rtol=0.03)


def test_sigmoid_calibration_matches_maximum_likelihood_fit_on_earliest_month(
    spark, data_dir
):
    trips = run_sql(data_dir, inputs_sql.SCORED_LATER_TRIPS).to_pandas()
    calibration_trips = trips[trips.file_month == trips.file_month.min()]
    design_matrix = np.column_stack(
        [calibration_trips.margin, np.ones(len(calibration_trips))]
    )
    slope, intercept = solve_newton(
        design_matrix, calibration_trips.long_trip.to_numpy(), 1, np.zeros(2)
    )
    calibrated = 1 / (1 + np.exp(-slope * trips.margin - intercept))
    trip_metrics = {
        "slope": slope,
        "shift": intercept,
        "long_trip_rate": trips.long_trip,
        "mean_calibrated": calibrated,
        "brier_before": (trips.score - trips.long_trip) ** 2,
        "brier_after": (calibrated - trips.long_trip) ** 2,
    }
    metrics_by_month = pd.DataFrame(trip_metrics).groupby(trips.file_month)
    result = (
        evaluation.sigmoid_calibration(spark, data_dir).orderBy("file_month").toPandas()
    )
    assert result.trips.tolist() == metrics_by_month.size().tolist()
    np.testing.assert_allclose(
        result[list(trip_metrics)], metrics_by_month.mean(), rtol=1e-9
    )


@pytest.mark.parametrize("long_seconds", [600, 2000], ids=["one class", "separable"])
def test_sigmoid_calibration_is_null_without_finite_optimum(
    spark, tmp_path, long_seconds
):
    model_terms = [term("trip_distance", coefficient=1.0, center=5.0, spread=1.0)]
    trips = [
        make_later_trip(),
        make_later_trip(seconds=long_seconds, trip_distance=9.0),
    ]
    result_df = evaluation.sigmoid_calibration(
        spark, write_tables(tmp_path, later_trips=trips, model_terms=model_terms)
    )
    assert values(result_df, "trips", "slope", "brier_after") == [(2, None, None)]


def test_isotonic_calibration_matches_pool_adjacent_violators(spark, data_dir):
    calibration = (
        evaluation.isotonic_calibration(spark, data_dir).orderBy("score").toArrow()
    )
    assert_same_rows(
        calibration.drop("calibrated_probability"),
        run_sql(data_dir, evaluation_sql.SCORE_COUNTS),
    )
    points = calibration.to_pandas()
    assert points.calibrated_probability.is_monotonic_increasing
    expected = pool_adjacent_violators(points.long_trips, points.trips)
    np.testing.assert_allclose(points.calibrated_probability, expected, atol=1e-12)


def test_empty_input_produces_no_estimates(spark, empty_dir):
    assert values(estimates.approx_roc_auc(spark, empty_dir)) == [
        (None, 0, 0, None, None, None)
    ]
    for job in (
        estimates.approx_trip_quantiles,
        estimates.approx_route_coverage,
        evaluation.label_cutoff_review,
        evaluation.sigmoid_calibration,
        evaluation.isotonic_calibration,
    ):
        assert job(spark, empty_dir).isEmpty()
