"""Model monitoring reports: error analysis for the saved model and drift from its training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcast.functions.times import format_month
from cabcast.model.inspection import evaluate_models, score_with_each
from cabcast.model.linear import CURRENT, LinearModel
from cabcast.operators import metrics
from cabcast.operators.profiling import population_stability_index, value_counts
from cabcast.plans.inputs import Inputs
from cabcast.sources.literals import literal_table
from cabcast.sources.tables import PICKUP
from cabcast.trips.features import DURATION, FEATURES, LABEL
from cabcast.trips.requests import (
    judge_requests,
    filter_valid_requests,
    union_request_updates,
    with_predictions,
    with_request_features,
)
from cabcast.trips.surroundings import with_borough, with_weather, with_zone

# Six-hour periods of the day, starting at midnight.
PERIODS = ("night", "morning", "afternoon", "evening")
# Lower bounds of the average speed bands, in mph. The first and last bands are implausible for real trips.
SPEED_BANDS = (0, 1, 3, 6, 12, 25, 50, 80)
# A difference larger than this many standard errors is considered statistically significant.
_SIGNIFICANCE_STD_ERRORS = 2


def monthly_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved model per later month, counting correct predictions gained or lost vs. the current model."""
    inputs = Inputs(spark, data_dir)
    saved_models = inputs.saved_models()
    current_model = saved_models.get(CURRENT) or inputs.current_model()
    change_conditions = {
        "gained": f"prediction = {LABEL} AND NOT was_right",
        "lost": f"prediction != {LABEL} AND was_right",
    }
    trips = _with_correctness_flag(current_model, inputs.clean_later_trips())
    evaluation = evaluate_models(
        trips,
        {CURRENT: current_model} | saved_models,
        "model_name",
        ["file_month"],
        change_conditions,
    )
    return evaluation.filter(F.col("model_name").isin(list(saved_models))).select(
        "model_name",
        "file_month",
        F.expr("tp + fp + fn + tn AS trips"),
        F.expr("tp + fn AS long_trips"),
        *metrics.headline_metrics(),
        *change_conditions,
    )


def challenger_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each challenger model significantly outperforms the current one on long and on short trips.

    Each row compares the two models' accuracy on one class. Standard errors are clustered by day
    because trips on the same day share traffic and weather and are not independent.
    """
    inputs = Inputs(spark, data_dir)
    saved_models = inputs.saved_models()
    current_model = saved_models.get(CURRENT) or inputs.current_model()
    group_keys = ["model_name", LABEL]
    group_window = Window.partitionBy(*group_keys)
    mean_gain = F.sum("gain").over(group_window) / F.sum("trips").over(group_window)
    daily_stats = (
        score_with_each(
            _with_correctness_flag(current_model, inputs.clean_later_trips()),
            {CURRENT: current_model} | saved_models,
            "model_name",
        )
        .filter(F.col("model_name") != CURRENT)
        .groupBy(*group_keys, F.col(PICKUP).cast("date"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if("was_right").alias("current_right"),
            F.expr(f"count_if(prediction = {LABEL}) - count_if(was_right) AS gain"),
        )
        .withColumn("surprise", F.col("gain") - mean_gain * F.col("trips"))
    )
    comparisons = daily_stats.groupBy(*group_keys).agg(
        F.sum("trips").alias("trips"),
        F.count("*").alias("days"),
        F.expr("sum(current_right) / sum(trips) AS current_right_share"),
        F.expr("sum(gain) / sum(trips) AS difference"),
        F.expr(
            "sqrt(try_divide(count(*), count(*) - 1) * sum(surprise * surprise)) / sum(trips) AS standard_error"
        ),
    )
    is_significant = f"abs(difference) > {_SIGNIFICANCE_STD_ERRORS} * standard_error"
    return comparisons.selectExpr(
        "*",
        f"if({is_significant}, if(difference > 0, 'better', 'worse'), 'unclear') AS verdict",
    )


def zone_error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and ROC-AUC per pickup zone to show where errors are concentrated."""
    inputs = Inputs(spark, data_dir)
    zone_metrics = metrics.evaluate(
        inputs.scored_later_trips(), LABEL, ["pulocationid"]
    )
    return with_zone(
        zone_metrics, inputs.table("zones"), "zone_name", "borough"
    ).selectExpr(
        "pulocationid",
        "zone_name",
        "borough",
        *metrics.CONFUSION_CELLS,
        "try_divide(tp, tp + fn) AS recall",
        "try_divide(fp, fp + tn) AS false_positive_rate",
        "roc_auc",
    )


def borough_period_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute false negative and false positive rates by borough and time of day for fairness analysis.

    A null grouping key marks a total across that dimension.
    """
    inputs = Inputs(spark, data_dir)
    group_counts = (
        with_borough(inputs.scored_later_trips(), inputs.table("zones"))
        .groupBy(
            "borough",
            F.get(F.lit(list(PERIODS)), F.expr("int(pickup_hour div 6)")).alias(
                "period"
            ),
        )
        .agg(*metrics.confusion_counts(LABEL))
    )
    # Add a zero-count row so the cube still produces a grand total when there are no trips.
    zero_counts = literal_table(
        spark,
        [dict.fromkeys(metrics.CONFUSION_CELLS, 0)],
        group_counts.schema.toNullable(),
    )
    totals = (
        group_counts.unionByName(zero_counts)
        .cube("borough", "period")
        .agg(
            F.expr("grouping_id() = 3 AS overall"),
            *(F.sum(col_name).alias(col_name) for col_name in metrics.CONFUSION_CELLS),
        )
        .selectExpr(
            "*", "tp + fp + fn + tn AS trips", "try_divide(fn, tp + fn) AS miss_rate"
        )
        .filter("trips > 0 OR overall")
    )
    # An unpartitioned window is safe here: the aggregated report has only five rows per borough.
    overall_miss_rate = F.max(F.when(F.col("overall"), F.col("miss_rate"))).over(
        Window.partitionBy()
    )
    return totals.select(
        "borough",
        "period",
        "trips",
        F.expr("tp + fn AS long_trips"),
        "miss_rate",
        F.expr("try_divide(fp, fp + tn) AS false_alarm_rate"),
        F.try_divide("miss_rate", overall_miss_rate).alias("miss_ratio"),
    )


def rain_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and predicted long-trip rates by hour in wet and dry weather to detect rain-related bias."""
    inputs = Inputs(spark, data_dir)
    weather_expr = "CASE WHEN precipitation_mm IS NULL THEN 'unknown' WHEN precipitation_mm > 0 THEN 'wet' ELSE 'dry' END"
    return (
        with_weather(inputs.scored_later_trips(), inputs.table("weather_readings"))
        .groupBy(F.expr(weather_expr).alias("weather"), "pickup_hour")
        .agg(
            F.count("*").alias("trips"),
            F.avg(LABEL).alias("long_trip_rate"),
            F.avg("score").alias("mean_score"),
            F.expr(f"count_if({LABEL} = 1 AND prediction = 0) AS missed_trips"),
        )
    )


def speed_band_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count model errors per average speed band to measure the impact of meter faults that pass cleaning.

    Cleaning validates distance and duration separately, so it misses a meter left running on a short ride.
    """
    speed_expr = f"trip_distance * 60 / {DURATION}"
    when_clauses = " ".join(
        f"WHEN {speed_expr} >= {lower_bound} THEN {lower_bound}"
        for lower_bound in reversed(SPEED_BANDS)
    )
    scored_trips = Inputs(spark, data_dir).scored_later_trips()
    band_counts = scored_trips.groupBy(
        F.expr(f"CASE {when_clauses} END AS mph_from")
    ).agg(*metrics.confusion_counts(LABEL))
    return band_counts.selectExpr(
        "mph_from",
        "tp + fp + fn + tn AS trips",
        "tp + fn AS long_trips",
        "fn AS missed_trips",
        "fp AS false_alarms",
        "try_divide(fn + fp, sum(fn + fp) OVER ()) AS share_of_errors",
    )


def request_outcome_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate request predictions against the reported trip outcomes, per pickup date."""
    inputs = Inputs(spark, data_dir)
    predictions = with_predictions(
        filter_valid_requests(inputs.table("trip_requests")), inputs.current_model()
    )
    return (
        judge_requests(
            union_request_updates(predictions, inputs.table("request_outcomes"))
        )
        .filter("verdict != 'unrequested'")
        .groupBy(F.expr("date(message.pickup_at) AS pickup_date"))
        .agg(
            F.count("*").alias("requests"),
            F.expr("count_if(verdict = 'unreported') AS unreported"),
            F.expr("count_if(verdict = 'unusable') AS unusable"),
            *metrics.confusion_counts(LABEL),
        )
    )


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per month and ID feature whose ID is missing, or is known, pooled or unseen by the saved model."""
    inputs = Inputs(spark, data_dir)
    counts = value_counts(inputs.clean_later_trips(), FEATURES.ids, ["file_month"])
    id_counts = counts.selectExpr(
        "file_month", "column_name AS feature", "whole AS id", "rows"
    )
    is_unseen = "id IS NOT NULL AND pooled IS NULL"
    status_conditions = {
        "missing": "id IS NULL",
        "own_level": "NOT pooled",
        "pooled": "pooled",
        "unseen": is_unseen,
    }
    return (
        id_counts.join(inputs.current_model().ids.table, ["feature", "id"], "left")
        .groupBy("file_month", "feature")
        .agg(
            *(
                F.expr(f"sum(if({condition}, rows, 0)) AS {status}_rows")
                for status, condition in status_conditions.items()
            ),
            F.expr(f"count_if({is_unseen}) AS unseen_ids"),
            F.expr(
                f"min_by(string(id), struct(-rows, string(id))) FILTER (WHERE {is_unseen}) AS top_unseen_id"
            ),
        )
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature and label drift from the first month using the population stability index (PSI)."""
    inputs = Inputs(spark, data_dir)
    return _drift(
        inputs.clean_trips(),
        inputs.clean_later_trips(),
        "file_month",
        [*FEATURES.names, LABEL],
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly request drift from the training trips using the population stability index per feature.

    No outcomes are needed, so drift can be detected before any trip ends. Every valid message is counted.
    """
    inputs = Inputs(spark, data_dir)
    requests = with_request_features(
        filter_valid_requests(inputs.table("trip_requests"))
    )
    requests_with_month = requests.withColumn("sent_month", format_month("sent_at"))
    return _drift(
        inputs.clean_trips(), requests_with_month, "sent_month", FEATURES.names
    )


def _with_correctness_flag(model: LinearModel, trips: DataFrame) -> DataFrame:
    return model.score(trips).selectExpr(
        *trips.columns, f"prediction = {LABEL} AS was_right"
    )


def _drift(
    baseline_df: DataFrame,
    comparison_df: DataFrame,
    period_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Compute the PSI per period and column, binning distances by whole miles.

    Distances large enough to overflow the bigint result of ``floor`` are already integral and left as is.
    """
    distance_bin = F.expr(
        "if(abs(trip_distance) < 1e18, floor(trip_distance), trip_distance)"
    )
    binned_dfs = (
        df.withColumn("trip_distance", distance_bin)
        for df in (baseline_df, comparison_df)
    )
    return population_stability_index(
        *binned_dfs, period_col, columns
    ).withColumnRenamed("column_name", "feature")
