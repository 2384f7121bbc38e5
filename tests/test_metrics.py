import numpy as np
import pytest

from cabcast.model.linear import with_prediction
from cabcast.operators import metrics
from tests.brute_force import pairwise_auc
from tests.comparing import table, values

CLASS_NAMES = ("no", "yes")


def make_predictions_df(spark, label_score_pairs):
    return with_prediction(table(spark, "label int, score double", label_score_pairs))


def evaluate_confusion_counts(spark, tp, fp, fn, tn):
    df = table(
        spark,
        "label int, score double, n bigint",
        [(1, 0.9, tp), (0, 0.9, fp), (1, 0.1, fn), (0, 0.1, tn)],
    )
    return metrics.evaluate(with_prediction(df), "label", weight="n")


def test_metrics_with_ties_and_scores_at_decision_threshold(spark):
    df = make_predictions_df(
        spark,
        [
            (1, 0.9),
            (1, 0.7),
            (0, 0.7),
            (1, 0.5),
            (0, 0.5),
            (0, 0.3),
            (0, 0.2),
            (0, 0.1),
        ],
    )
    evaluation = metrics.evaluate(df, "label")
    assert values(evaluation, *metrics.CONFUSION_CELLS) == [(2, 1, 1, 4)]
    assert values(evaluation, *metrics.headline_metrics()) == [
        (0.75, 0.6667, 0.6667, 0.6667, 0.8667)
    ]


def test_reports_on_imbalanced_test_set(spark):
    evaluation = evaluate_confusion_counts(spark, tp=1817, fp=1703, fn=290, tn=20_190)
    baseline_row, model_row = values(
        metrics.compare_with_constant_baseline(evaluation, "model", "guess", 0)
    )
    assert baseline_row == ("guess", 0.9122, 0, 0, 0, 0.5)
    assert model_row[:5] == ("model", 0.917, 0.5162, 0.8624, 0.6458)
    assert values(metrics.class_report(evaluation, CLASS_NAMES)) == [
        ("no", 0.9858, 0.9222, 0.953, 21_893),
        ("yes", 0.5162, 0.8624, 0.6458, 2107),
        ("accuracy", None, None, 0.917, 24_000),
        ("macro avg", 0.751, 0.8923, 0.7994, 24_000),
        ("weighted avg", 0.9446, 0.917, 0.926, 24_000),
    ]


def test_auc_is_null_for_single_class(spark):
    comparison = metrics.compare_with_constant_baseline(
        evaluate_confusion_counts(spark, tp=3, fp=0, fn=1, tn=0), "model", "guess", 1
    )
    assert values(comparison) == [
        ("guess", 1, 1, 1, 1, None),
        ("model", 0.75, 1, 0.75, 0.8571, None),
    ]


def test_auc_pair_counts_do_not_overflow_with_large_weights(spark):
    evaluation = evaluate_confusion_counts(
        spark, tp=3 * 10**12, fp=10**12, fn=10**12, tn=3 * 10**12
    )
    assert values(evaluation, "roc_auc") == [pytest.approx(0.75)]


@pytest.mark.parametrize("spread", [1.0, 1e-4, 1e-8])
def test_auc_and_bounds_agree_with_pairwise_reference(spark, spread):
    rng = np.random.default_rng(11)
    labels = rng.integers(0, 2, 2000)
    scores = np.append(
        0.5 + spread * (rng.beta(2 + labels[4:], 2) - 0.5), [0, 0, 1, 1]
    )[np.r_[-4:1996]]
    df = make_predictions_df(spark, zip(labels, scores, strict=True)).selectExpr(
        "*", "'all' AS month"
    )
    expected_auc = pairwise_auc(labels, scores)
    assert values(metrics.roc_auc(df, "label")) == [
        pytest.approx(expected_auc, abs=1e-12)
    ]
    assert values(metrics.evaluate(df, "label", for_report=True), "roc_auc") == [
        round(expected_auc, 4)
    ]
    for keys, max_range in (["month"], 1), ([], 0.01), ([], 0):
        ((low, high),) = values(
            metrics.bounded_auc(df, "label", keys, str(max_range)),
            "auc_low",
            "auc_high",
        )
        assert low - 1e-12 <= expected_auc <= high + 1e-12
        assert high - low <= max_range


@pytest.mark.parametrize(("nudge", "area"), [(-1e-9, 0.9999), (1e-9, 1.0)])
def test_rounded_auc_reflects_score_order_within_bin(spark, nudge, area):
    df = make_predictions_df(
        spark, [(1, 0.9)] * 99 + [(0, 0.1)] * 99 + [(1, 0.5 + nudge), (0, 0.5)]
    )
    assert values(metrics.evaluate(df, "label", for_report=True), "roc_auc") == [area]
