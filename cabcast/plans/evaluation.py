"""Out-of-time evaluation of the saved model on the months after its training month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions.numbers import ratio_or_zero, sigmoid
from cabcast.model.baseline import HistoryBaseline
from cabcast.model.calibration import fit_isotonic, fit_sigmoid
from cabcast.model.encoder import Features
from cabcast.model.inspection import evaluate_models
from cabcast.operators import metrics
from cabcast.operators.parallel import run_concurrently
from cabcast.plans.inputs import Inputs
from cabcast.sources.workspace import materialize
from cabcast.trips.features import DURATION, LABEL, ROUTE
from cabcast.trips.summaries import (
    BASELINE_NAME,
    LOGISTIC_NAME,
    SHORT_CLASS_NAMES,
    long_trip_rate,
    build_trip_count_aggs,
)
from cabcast.trips.surroundings import with_borough

RECALL_TARGETS_PCT = (80, 90, 95, 99)
# Candidate costs of a false negative (a missed long trip), relative to a false positive.
MISS_COSTS = (1, 2, 5, 10, 20)
LABEL_CUTOFFS_MIN = (15, 20, 30, 45, 60)
SCORE_BANDS = 10
ROUTE_BASELINE_NAME = "Route history baseline"


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, precision, recall, F1 and ROC-AUC for the model and a first-month majority-class baseline."""
    inputs = Inputs(spark, data_dir)
    (trip_count, long_trip_count), evaluation = run_concurrently(
        spark,
        lambda: inputs.clean_trips().agg(*build_trip_count_aggs()).first(),
        lambda: metrics.evaluate(inputs.scored_later_trips(), LABEL, for_report=True),
    )
    return metrics.compare_with_constant_baseline(
        evaluation, LOGISTIC_NAME, BASELINE_NAME, int(2 * long_trip_count > trip_count)
    )


def route_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with a stronger baseline: each route's long-trip rate in the first month."""
    inputs = Inputs(spark, data_dir)
    baseline = HistoryBaseline.fit(
        inputs.clean_trips(), Features(numeric=(), ids=ROUTE, label=LABEL)
    )
    models = {ROUTE_BASELINE_NAME: baseline, LOGISTIC_NAME: inputs.current_model()}
    return evaluate_models(inputs.clean_later_trips(), models, "model").select(
        "model", *metrics.headline_metrics()
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by actual and predicted class."""
    return metrics.confusion_table(
        _load_confusion_counts(spark, data_dir), SHORT_CLASS_NAMES
    ).withColumnRenamed("rows", "trips")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, F1 and support per class, plus accuracy and the macro and weighted averages."""
    return metrics.class_report(
        _load_confusion_counts(spark, data_dir), SHORT_CLASS_NAMES
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC and precision-recall curves, with one row per score threshold."""
    return metrics.flagged_by_threshold(
        Inputs(spark, data_dir).scored_later_trips(), LABEL
    ).select(
        "threshold",
        "tp",
        "fp",
        ratio_or_zero("tp", "positives").alias("recall"),
        ratio_or_zero("fp", "negatives").alias("false_positive_rate"),
        F.expr("tp / (tp + fp) AS precision"),
    )


def recall_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest score thresholds that reach 80, 90, 95 and 99% recall in each borough."""
    inputs = Inputs(spark, data_dir)
    scored_df = with_borough(inputs.scored_later_trips(), inputs.table("zones"))
    # Counts accumulate as the threshold decreases, so the highest qualifying threshold has the minimum counts.
    return (
        metrics.flagged_by_threshold(scored_df, LABEL, ["borough"])
        .withColumn("target_pct", F.explode(F.lit(list(RECALL_TARGETS_PCT))))
        .filter("positives > 0 AND tp * 100 >= target_pct * positives")
        .groupBy("borough", "target_pct")
        .agg(
            F.max("threshold").alias("threshold"),
            F.expr("min(tp + fp) AS flagged_trips"),
            F.expr("min(tp) / min(positives) AS recall"),
            F.expr("min(tp) / min(tp + fp) AS precision"),
        )
    )


def cost_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum-cost score threshold when a false negative costs 1, 2, 5, 10 or 20 false positives.

    Ties go to the highest threshold. A null threshold flags no trips and ranks above all others.
    ``cost_at_half`` is the cost of flagging scores above 0.5.
    """
    costs_df = (
        metrics.flagged_by_threshold(
            Inputs(spark, data_dir).scored_later_trips(), LABEL
        )
        .withColumn("miss_cost", F.explode(F.lit(list(MISS_COSTS))))
        .selectExpr("*", "positives - tp AS missed_trips", "fp AS false_alarms")
        .selectExpr("*", "miss_cost * missed_trips + false_alarms AS cost")
    )
    cost_at_half_sql = "coalesce(min_by(cost, threshold) FILTER (WHERE threshold > 0.5), max(miss_cost * positives))"
    min_cost_sql = "min_by(struct(threshold, missed_trips, false_alarms, cost), struct(cost, -threshold))"
    all_negative_sql = "double(NULL) AS threshold, positives AS missed_trips, 0L AS false_alarms, miss_cost * positives AS cost"
    candidates_df = costs_df.groupBy("miss_cost").agg(
        F.expr(f"{min_cost_sql} AS flagging"),
        F.expr(f"max(struct({all_negative_sql})) AS idle"),
        F.expr(f"{cost_at_half_sql} AS cost_at_half"),
    )
    best_df = candidates_df.selectExpr(
        "*", "if(flagging.cost < idle.cost, flagging, idle) AS cheapest"
    )
    return best_df.select("miss_cost", "cheapest.*", "cost_at_half")


def label_cutoff_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's ROC-AUC with the long-trip label cutoff set to 15, 20, 30, 45 or 60 minutes.

    A high ROC-AUC means that the cutoff only needs a new score threshold, without retraining. The
    AUC values are approximated from histograms and are accurate to within 0.001.
    """
    relabeled_df = (
        Inputs(spark, data_dir)
        .scored_later_trips()
        .withColumn("cutoff_min", F.explode(F.lit(list(LABEL_CUTOFFS_MIN))))
        .withColumn(LABEL, F.expr(f"int({DURATION} >= cutoff_min)"))
    )
    auc_df = metrics.bounded_auc(relabeled_df, LABEL, ["cutoff_min"], max_range="0.002")
    summary_df = auc_df.selectExpr(
        "cutoff_min",
        "positives + negatives AS trips",
        "positives AS long_trips",
        "roc_auc",
    )
    return summary_df.select(
        "cutoff_min", "trips", "long_trips", long_trip_rate(), "roc_auc"
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed long-trip rates in ten score bands, including empty bands."""
    band_stats_df = (
        Inputs(spark, data_dir)
        .scored_later_trips()
        .groupBy(
            F.expr(
                f"int(least(floor(score * {SCORE_BANDS}), {SCORE_BANDS - 1})) AS band"
            )
        )
        .agg(
            F.count("*").alias("trips"),
            F.avg("score").alias("mean_score"),
            F.avg(LABEL).alias("long_trip_rate"),
            _brier_score("score").alias("brier"),
        )
    )
    # Safe to broadcast: both sides of the join have at most one row per band.
    all_bands_df = spark.range(SCORE_BANDS, numPartitions=1).selectExpr(
        "int(id) AS band"
    )
    return all_bands_df.join(F.broadcast(band_stats_df), "band", "left").fillna(
        0, "trips"
    )


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit sigmoid calibration on the earliest month's margins and report monthly Brier scores before and after."""
    scored_df = materialize(
        Inputs(spark, data_dir)
        .scored_later_trips()
        .select("file_month", "margin", LABEL)
    )
    (earliest_month,) = scored_df.agg(F.min("file_month")).first()
    sigmoid_params = fit_sigmoid(
        scored_df.filter(F.col("file_month") == earliest_month), LABEL
    ) or (None, None)
    slope, shift = (F.lit(value).cast("double") for value in sigmoid_params)
    probability_cols = {
        "score": sigmoid(F.col("margin")),
        "calibrated": sigmoid(slope * F.col("margin") + shift),
    }
    return (
        scored_df.withColumns(probability_cols)
        .groupBy("file_month")
        .agg(
            F.count("*").alias("trips"),
            slope.alias("slope"),
            shift.alias("shift"),
            F.avg(LABEL).alias("long_trip_rate"),
            F.avg("calibrated").alias("mean_calibrated"),
            _brier_score("score").alias("brier_before"),
            _brier_score("calibrated").alias("brier_after"),
        )
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a non-decreasing mapping from model scores to observed long-trip probabilities."""
    calibration_df = fit_isotonic(Inputs(spark, data_dir).scored_later_trips(), LABEL)
    return calibration_df.withColumnsRenamed(
        {"rows": "trips", "positives": "long_trips"}
    )


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Inputs(spark, data_dir)
        .scored_later_trips()
        .agg(*metrics.confusion_counts(LABEL))
    )


def _brier_score(probability_col: str) -> Column:
    return F.expr(f"avg(({probability_col} - {LABEL}) * ({probability_col} - {LABEL}))")
