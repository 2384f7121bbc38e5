import random

import numpy as np
import pytest

from cabcast.model import logistic
from cabcast.model.encoder import Features
from cabcast.model.linear import ModelStore, rank_coefficients
from cabcast.model.training import MissingClassError, TrainingSet
from cabcast.plans import inputs_sql, training
from cabcast.plans.inputs import Inputs
from cabcast.trips.features import FEATURES, cast_ids_to_string
from tests.awkward import make_clean_trips
from tests.brute_force import ExactModel, solve_newton
from tests.comparing import run_sql, table, values
from tests.records import make_trip, write_tables


def coefficients(model):
    return dict(values(rank_coefficients(model.terms), "feature", "coefficient"))


def fit_exact_model(data_dir, **model_kwargs):
    return ExactModel(
        run_sql(data_dir, inputs_sql.CLEAN_TRIPS).to_pandas(), **model_kwargs
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_saved_model_matches_exact_solution(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    exact = fit_exact_model(data_dir)
    ranked_df = training.fit_logistic(spark, data_dir, str(tmp_path)).orderBy("rank")
    assert dict(values(ranked_df, "feature", "coefficient")) == pytest.approx(
        exact.coefficients.to_dict(), abs=1e-5
    )

    intercept, *feature_rows = ranked_df.collect()
    assert (intercept.feature, intercept.rank) == ("intercept", None)
    assert [row.rank for row in feature_rows] == list(range(1, len(feature_rows) + 1))
    assert feature_rows == sorted(
        feature_rows, key=lambda row: (-abs(row.coefficient), row.feature)
    )
    assert all(
        row.direction.startswith("Higher") == (row.coefficient >= 0)
        for row in feature_rows
    )

    model = ModelStore(spark, f"{tmp_path}/models", FEATURES).load()
    scored_pdf = (
        cast_ids_to_string(model.score(Inputs(spark, data_dir).clean_later_trips()))
        .toArrow()
        .to_pandas()
    )
    np.testing.assert_allclose(scored_pdf.score, exact.scores(scored_pdf), atol=1e-5)


def test_c_is_inverse_regularization_strength(spark, awkward_dir):
    c_values = [1e-4, 0.01, 100.0]
    models = logistic.fit_regularization_path(
        TrainingSet.of(Inputs(spark, awkward_dir).clean_trips(), FEATURES), c_values
    )
    for c, model in zip(c_values, models, strict=True):
        assert coefficients(model) == pytest.approx(
            fit_exact_model(awkward_dir, c=c).coefficients.to_dict(), abs=1e-4
        )


def test_fit_converges_with_high_cardinality_feature(spark):
    rng = np.random.default_rng(1)
    depot = np.repeat(np.arange(2100), 2)
    x = rng.normal(size=4200).round(1)
    y = (
        rng.random(4200) < 1 / (1 + np.exp(1 - x - rng.normal(size=2100)[depot]))
    ).astype(int)
    df = table(
        spark,
        "x double, depot int, y int, copies bigint",
        zip(x, depot, y, [30] * 4200, strict=True),
    )
    coefs = coefficients(
        logistic.fit_logistic(
            TrainingSet.of_compacted(df, Features(("x",), ("depot",), "y"))
        )
    )
    assert len(coefs) == 2102

    z = (x - x.mean()) / x.std()
    depot_coefs = np.array([coefs[f"depot_{depot_id}"] for depot_id in range(2100)])
    weights = 30 * len(y) / (2 * np.bincount(y)[y])
    residuals = weights * (
        1 / (1 + np.exp(-coefs["intercept"] - coefs["x"] * z - depot_coefs[depot])) - y
    )
    gradient = [
        residuals.sum(),
        residuals @ z + coefs["x"],
        *(np.bincount(depot, residuals) + depot_coefs),
    ]
    assert np.abs(gradient).max() < 1e-3


def test_feature_subset_models_match_independent_fits(spark, awkward_dir):
    subsets = [
        FEATURES.without("trip_distance", "ratecodeid"),
        FEATURES.without(*FEATURES.ids),
    ]
    models = logistic.fit_feature_subsets(
        TrainingSet.of(Inputs(spark, awkward_dir).clean_trips(), FEATURES), subsets
    )
    for features, model in zip(subsets, models, strict=True):
        exact = fit_exact_model(awkward_dir, features=features)
        assert coefficients(model) == pytest.approx(
            exact.coefficients.to_dict(), abs=1e-5
        )


@pytest.mark.parametrize(
    "trips",
    [
        [make_trip(), make_trip(seconds=2000)],
        [
            make_trip(vendorid=None),
            make_trip(seconds=2000, trip_distance=20, vendorid=None),
        ],
        [make_trip()] * 5000
        + [make_trip(seconds=2000, trip_distance=60, pulocationid=5)],
    ],
    ids=["indistinguishable", "separable", "one long trip"],
)
def test_fit_converges_on_degenerate_training_sets(spark, tmp_path, trips):
    data_dir = write_tables(tmp_path, trips=trips)
    coefs = dict(
        values(training.fit_logistic(spark, data_dir), "feature", "coefficient")
    )
    assert coefs == pytest.approx(
        fit_exact_model(data_dir).coefficients.to_dict(), abs=1e-4
    )


@pytest.mark.parametrize(("seconds", "miles"), [(600, 55.0), (2000, 0.2)])
def test_fit_converges_with_heavily_duplicated_outlier(spark, tmp_path, seconds, miles):
    outlier = make_trip(
        seconds=seconds, trip_distance=miles, pulocationid=7, vendorid=9
    )
    data_dir = write_tables(
        tmp_path,
        trips=make_clean_trips(random.Random(3), "2024-01", 4000) + [outlier] * 2000,
    )
    coefs = dict(
        values(training.fit_logistic(spark, data_dir), "feature", "coefficient")
    )
    assert coefs == pytest.approx(
        fit_exact_model(data_dir).coefficients.to_dict(), abs=1e-4
    )


def test_solver_is_numerically_stable_with_large_frequency_weights(spark):
    unique_rows = [
        (x, zone, y) for x in (-1.0, 0.0, 2.0) for zone in (1, 2, 3) for y in (0, 1)
    ]
    weights = np.random.default_rng(2).integers(10**9, 10**11, len(unique_rows))
    weighted_rows = [(*row, n) for row, n in zip(unique_rows, weights, strict=True)]
    df = table(spark, "x double, zone int, y int, copies bigint", weighted_rows)
    model = logistic.fit_logistic(
        TrainingSet.of_compacted(df, Features(("x",), ("zone",), "y"))
    )

    x, zone, y = np.array(unique_rows).T
    design_matrix = np.column_stack([x, zone == 1, zone == 2, zone == 3])
    unpenalized = solve_newton(
        design_matrix,
        y,
        weights / np.where(y, weights @ y, weights @ (1 - y)),
        np.zeros(4),
    )
    np.testing.assert_allclose(
        values(model.score(df), "margin"), design_matrix @ unpenalized, atol=1e-5
    )


@pytest.mark.parametrize("trips", [[], [make_trip(), make_trip()]])
def test_fit_requires_both_classes(spark, tmp_path, trips):
    with pytest.raises(MissingClassError):
        training.fit_logistic(spark, write_tables(tmp_path, trips=trips))
