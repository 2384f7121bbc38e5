"""Evaluation metrics for binary classifiers.

The operators take a DataFrame with a 0/1 label, a ``score`` between 0 and 1 and a 0/1 ``prediction``.
Class 1 is the positive class. Rows are pre-aggregated by rounded score before any sort.

Scores rarely repeat, so exact ROC-AUC still shuffles about one score per input row. Binning the
scores shuffles only one histogram per task, and only loses the order of pairs within a bin. This
gives lower and upper bounds on the AUC, which often agree to the required precision.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcast.functions.numbers import ratio_or_zero, round_half_up, quantize_probability
from cabcast.operators.lookup import materialize_aggregate
from cabcast.operators.running import running_totals
from cabcast.operators.score_bands import BAND_BITS, band_totals

# The cells of a confusion matrix, as (actual, predicted).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
REPORT_DECIMALS = 4
# Scores equal to this many decimals are treated as ties, for AUC and thresholds respectively.
AUC_DECIMALS = 9
THRESHOLD_DECIMALS = 6
# Unaggregated scores use narrower bands, so that a dense score range is still spread across tasks.
_NARROW_BAND_BITS = 14
# Score bin widths as powers of two, giving 15,259 bins, 244,141 bins, and one bin per score.
_COARSE_BITS, _FINE_BITS, _EXACT_BITS = 16, 12, 0
_PACKABLE_TYPES = {"tinyint", "smallint", "int", "bigint", "string"}


def confusion_counts(label: str, weight: str | None = None) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates. ``weight`` is an optional frequency weight."""
    conditions = {
        cell: f"{label} = {actual} AND prediction = {predicted}"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    }
    return _count_where(conditions, weight)


def evaluate(
    scored: DataFrame,
    label: str,
    keys: Sequence[str] = (),
    weight: str | None = None,
    extra_counts: Mapping[str, str] | None = None,
    for_report: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Compute confusion counts and exact ``roc_auc`` per group. The AUC is null if a class is absent.

    ``extra_counts`` maps column names to SQL conditions counted in the same pass. The AUC is rounded
    only with ``for_report``, which is far cheaper on a large table. With ``packed``, Python workers
    pack the scores for the exact AUC, which reduces the shuffle when groups are few and large.
    """
    extra_counts = extra_counts or {}
    predicted_positive = {
        "tp": f"{label} = 1 AND prediction = 1",
        "fp": f"{label} = 0 AND prediction = 1",
    }
    conditions = {**predicted_positive, **extra_counts}
    if for_report:
        low, high, exact = (
            round_half_up(name, REPORT_DECIMALS)
            for name in ("auc_low", "auc_high", "roc_auc")
        )
        count_aggs = _count_where(_class_conditions(label) | conditions, weight)
        auc_df = materialize_aggregate(
            _auc_bounds(scored, keys, count_aggs, list(conditions), _FINE_BITS)
        ).withColumn("roc_auc", low)
        if not auc_df.filter(low != high).isEmpty():
            auc_df = materialize_aggregate(
                _exact_auc(scored, label, keys, weight, conditions, packed)
            ).withColumn("roc_auc", exact)
    else:
        auc_df = _exact_auc(scored, label, keys, weight, conditions, packed)
    return auc_df.selectExpr(
        *keys,
        "tp",
        "fp",
        "positives - tp AS fn",
        "negatives - fp AS tn",
        *extra_counts,
        "roc_auc",
    )


def roc_auc(
    scored: DataFrame,
    label: str,
    keys: Sequence[str] = (),
    weight: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute only the exact ``roc_auc`` per group. Shuffles less than ``evaluate`` and needs no prediction.

    If ``num_partitions`` is set, rows are shuffled once into that many partitions with no map-side
    aggregation. Frequent scores should then be pre-aggregated into a few rows with a frequency ``weight``.
    """
    banded = scored.select("*", _quantized_score()).select(
        "*", _score_band(_NARROW_BAND_BITS if num_partitions else BAND_BITS)
    )
    partitioned = (
        banded.repartition(num_partitions, "band", *keys) if num_partitions else banded
    )
    score_counts = partitioned.groupBy(*keys, "band", "tick").agg(
        *_class_counts(label, weight)
    )
    return _banded_auc(score_counts, keys, []).select(*keys, "roc_auc")


def bounded_auc(
    scored: DataFrame, label: str, keys: Sequence[str], max_range: str
) -> DataFrame:
    """Estimate ``roc_auc`` per group from a score histogram, with bounds ``auc_low`` and ``auc_high``.

    ``max_range`` is a SQL expression that may use the group's ``positives`` and ``negatives``. The input
    is rescanned with narrower bins only if the gap between a group's bounds exceeds it.
    """
    bin_bits = (_COARSE_BITS, _FINE_BITS, _EXACT_BITS)
    estimates = (
        _auc_bounds(scored, keys, _class_counts(label), [], bits) for bits in bin_bits
    )
    return _evaluate_with_fallback(
        estimates, F.expr(f"auc_high - auc_low > {max_range}")
    )


def headline_metrics() -> list[Column]:
    """Return accuracy, precision, recall, F1 and ROC-AUC from the output of ``evaluate``, rounded for reporting."""
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    accuracy = ratio_or_zero(tp + tn, tp + fp + fn + tn)
    metrics = {"accuracy": accuracy, **_class_metrics(tp, fp, fn), "roc_auc": "roc_auc"}
    return [
        round_half_up(value, REPORT_DECIMALS).alias(name)
        for name, value in metrics.items()
    ]


def compare_with_constant_baseline(
    evaluation: DataFrame, model_name: str, baseline_name: str, baseline_class: int
) -> DataFrame:
    """Return two rows of headline metrics: one for a constant-class baseline and one for the evaluated model.

    The baseline needs no second pass: its confusion counts follow from the class sizes, and its
    AUC is 0.5 because all its scores tie.
    """
    class_sizes = {1: "tp + fn", 0: "fp + tn"}
    baseline_counts = [
        F.expr(
            f"{class_sizes[actual] if predicted == baseline_class else '0L'} AS {cell}"
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    baseline = F.struct(
        F.lit(baseline_name).alias("model"),
        *baseline_counts,
        F.expr("nvl2(roc_auc, 0.5D, NULL) AS roc_auc"),
    )
    model = F.struct(F.lit(model_name).alias("model"), *CONFUSION_CELLS, "roc_auc")
    return evaluation.select(F.inline(F.array(baseline, model))).select(
        "model", *headline_metrics()
    )


def confusion_table(counts: DataFrame, class_names: Sequence[str]) -> DataFrame:
    """Unpivot one row of confusion counts into one row per matrix cell, with the count in ``rows``."""
    cells = ", ".join(
        f"{CONFUSION_CELLS[cell][0]}, {CONFUSION_CELLS[cell][1]}, {cell}"
        for cell in sorted(CONFUSION_CELLS, key=CONFUSION_CELLS.get)
    )
    names = F.lit(list(class_names))
    return counts.selectExpr(f"stack(4, {cells}) AS (actual, predicted, rows)").select(
        "actual",
        "predicted",
        F.get(names, "actual").alias("actual_label"),
        F.get(names, "predicted").alias("predicted_label"),
        "rows",
    )


def class_report(counts: DataFrame, class_names: Sequence[str]) -> DataFrame:
    """Report per-class metrics, accuracy, and macro and weighted averages from one row of confusion counts."""
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    neg_metrics = _class_metrics(tn, fn, fp)
    pos_metrics = _class_metrics(tp, fp, fn)
    negatives, positives = tn + fp, tp + fn
    total = negatives + positives
    macro = {name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in pos_metrics}
    weighted = {
        name: ratio_or_zero(
            neg_metrics[name] * negatives + pos_metrics[name] * positives, total
        )
        for name in macro
    }
    report_rows = [
        (class_names[0], neg_metrics, negatives),
        (class_names[1], pos_metrics, positives),
        (
            "accuracy",
            {
                "precision": F.lit(None),
                "recall": F.lit(None),
                "f1": ratio_or_zero(tp + tn, total),
            },
            total,
        ),
        ("macro avg", macro, total),
        ("weighted avg", weighted, total),
    ]
    values = [
        value
        for label, metrics, support in report_rows
        for value in (F.lit(label), *metrics.values(), support)
    ]
    report = counts.select(
        F.stack(F.lit(len(report_rows)), *values).alias(
            "label", *pos_metrics, "support"
        )
    )
    return report.withColumns(
        {name: round_half_up(name, REPORT_DECIMALS) for name in pos_metrics}
    )


def threshold_counts(
    scored: DataFrame, label: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and ``threshold``, the score rounded to 6 decimals."""
    threshold = (
        quantize_probability(F.col("score"), THRESHOLD_DECIMALS)
        / 10**THRESHOLD_DECIMALS
    )
    return scored.groupBy(*keys, threshold.alias("threshold")).agg(
        *_class_counts(label)
    )


def flagged_by_threshold(
    scored: DataFrame, label: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Count ``tp`` and ``fp`` at or above each threshold per group, with total ``positives`` and ``negatives``."""
    counts = threshold_counts(scored, label, keys)
    totals = running_totals(
        counts,
        keys,
        "-threshold",
        "floor(-threshold * 1000)",
        ["positives", "negatives"],
    )
    return totals.selectExpr(
        *keys,
        "threshold",
        "positives_running AS tp",
        "negatives_running AS fp",
        "positives_total AS positives",
        "negatives_total AS negatives",
    )


def _evaluate_with_fallback(
    candidates: Iterable[DataFrame], needs_fallback: Column
) -> DataFrame:
    """Materialize candidates in order and return the first with no row matching ``needs_fallback``, or the last."""
    for candidate in candidates:
        if (
            (result := materialize_aggregate(candidate))
            .filter(needs_fallback)
            .isEmpty()
        ):
            break
    return result


def _exact_auc(
    scored: DataFrame,
    label: str,
    keys: Sequence[str],
    weight: str | None,
    extra_counts: Mapping[str, str],
    packed: bool,
) -> DataFrame:
    """Like ``_auc_from_counts``, but from raw rows. ``packed`` applies only if the key and weight types support it."""
    conditions = _class_conditions(label) | extra_counts
    if not packed or any(
        dtype not in _PACKABLE_TYPES
        for _, dtype in scored.select(*keys, F.expr(weight or "1")).dtypes
    ):
        score_counts = scored.groupBy(*keys, _quantized_score()).agg(
            *_count_where(conditions, weight)
        )
        return _auc_from_counts(score_counts, keys, list(extra_counts))
    count_exprs = {
        name: f"if({cond}, {weight or 1}, 0)" for name, cond in conditions.items()
    }
    return _auc_from_band_totals(
        band_totals(scored, keys, _quantized_score(), count_exprs),
        keys,
        list(extra_counts),
    )


def _auc_bounds(
    scored: DataFrame,
    keys: Sequence[str],
    count_aggs: Sequence[Column],
    sum_cols: Sequence[str],
    bin_bits: int,
) -> DataFrame:
    """Compute binned AUC, counting ambiguous pairs as tied, discordant (``auc_low``) and concordant (``auc_high``)."""
    bins = (
        scored.select("*", _quantized_score())
        .groupBy(*keys, F.shiftright("tick", bin_bits))
        .agg(
            *count_aggs,
            F.expr("min(tick) < max(tick) AS mixed"),
            F.expr("min(tick) AS tick"),
        )
        .selectExpr("*", "if(mixed, double(positives) * negatives, 0D) AS doubtful")
    )
    max_error = "try_divide(doubtful / 2, double(positives) * negatives)"
    bounds = {
        "auc_low": F.expr(f"nvl2(roc_auc, greatest(roc_auc - {max_error}, 0D), NULL)"),
        "auc_high": F.expr(f"nvl2(roc_auc, least(roc_auc + {max_error}, 1D), NULL)"),
    }
    return (
        _auc_from_counts(bins, keys, [*sum_cols, "doubtful"])
        .withColumns(bounds)
        .drop("doubtful")
    )


def _auc_from_counts(
    counts: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Compute ``roc_auc``, the probability that a positive ranks above a negative, with ties counting as half.

    ``counts`` has ``positives`` and ``negatives`` per group and ``tick``, which are summed along with ``sum_cols``.
    Pairs are counted within score bands and then across bands, as doubles to avoid bigint overflow.
    """
    return _banded_auc(counts.select("*", _score_band(BAND_BITS)), keys, sum_cols)


def _banded_auc(
    counts: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    with_ties = counts.selectExpr("*", "0.5D * positives * negatives AS wins")
    return _auc_from_band_totals(
        _aggregate_wins(with_ties, ["band", *keys], "tick", sum_cols), keys, sum_cols
    )


def _auc_from_band_totals(
    bands: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    auc_expr = "try_divide(wins, double(positives) * negatives) AS roc_auc"
    return _aggregate_wins(bands, keys, "band", sum_cols).selectExpr(
        *keys, "positives", "negatives", *sum_cols, auc_expr
    )


def _aggregate_wins(
    partials: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge partial aggregates per group, adding to ``wins`` the pairs whose negative is lower in ``order_by``."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partials.withColumn("outscored", F.sum("negatives").over(preceding_window))
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(wins + double(positives) * coalesce(outscored, 0)) AS wins"),
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("positives", "negatives", *sum_cols)
            ),
        )
    )


def _class_conditions(label: str) -> dict[str, str]:
    return {"positives": f"{label} = 1", "negatives": f"{label} = 0"}


def _class_counts(label: str, weight: str | None = None) -> list[Column]:
    return _count_where(_class_conditions(label), weight)


def _count_where(
    conditions: Mapping[str, str], weight: str | None = None
) -> list[Column]:
    return [
        F.expr(f"coalesce(sum(if({cond}, {weight or 1}, 0)), 0) AS {name}")
        for name, cond in conditions.items()
    ]


def _quantized_score() -> Column:
    return quantize_probability(F.col("score"), AUC_DECIMALS).alias("tick")


def _score_band(bits: int) -> Column:
    return F.shiftright("tick", bits).alias("band")


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
