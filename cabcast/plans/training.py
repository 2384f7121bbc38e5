"""Train on the first month and read the resulting reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.model import logistic
from cabcast.model.linear import ModelStore, rank_coefficients
from cabcast.model.training import TrainingSet
from cabcast.plans.inputs import Inputs
from cabcast.plans.run import TOP_COEFFICIENTS, read_report, run_folders, run_training
from cabcast.sources.reports import write_csv
from cabcast.sources.workspace import output_folder
from cabcast.trips.cleaning import (
    CLEAN_STEP,
    RAW_STEP,
    SAMPLE_STEP,
    cleaning_steps,
    count_remaining_trips,
    build_run_audit,
)
from cabcast.trips.features import FEATURES, LABEL, feature_catalog
from cabcast.trips.summaries import BASELINE_NAME, LOGISTIC_NAME, SAMPLE_SIZE

QUICK_SAMPLE_SIZE = 30_000

# Audit steps that provide the raw, clean and sampled row counts.
_MILESTONES = {
    RAW_STEP.name: "raw",
    CLEAN_STEP.name: "clean",
    SAMPLE_STEP.name: "sample",
}
# Audit steps and catalog entries shown in the written report.
_DISPLAY_STEPS = (
    "03_filter_pickup_month",
    "04_filter_duration",
    "05_filter_distance",
    "06_filter_passengers",
    "07_filter_positive_fare",
    "09_filter_standard_ratecode",
    "12_feature_engineering",
    "13_model_sample",
)
_DISPLAY_FEATURES = (
    "pickup_hour",
    "pickup_dayofweek",
    "is_weekend",
    "airport_trip",
    LABEL,
)


def train_and_evaluate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run training on all clean trips, and compare the model with the majority baseline on the test split."""
    stack_args = f"'{BASELINE_NAME}', baseline_most_frequent, '{LOGISTIC_NAME}', logistic_regression"
    trips_path = Inputs(spark, data_dir).path("trips")
    return (
        run_training(
            spark,
            trips_path,
            *run_folders(spark, trips_path, output_dir),
            sample_size=0,
        )
        .selectExpr("*", f"stack(2, {stack_args}) AS (model, metrics)")
        .selectExpr(
            "model",
            "dataset.raw_rows",
            "dataset.clean_rows_before_sampling AS clean_rows",
            "train_test_split.train_rows",
            "train_test_split.test_rows",
            "dataset.long_trip_rate",
            "metrics.*",
        )
    )


def sampled_run_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Run training on the modeling sample, and return the main fields of its summary."""
    trips_path = Inputs(spark, data_dir).path("trips")
    base_dir = output_folder(spark, output_dir)
    return run_training(
        spark, trips_path, f"{base_dir}/reports", f"{base_dir}/models", sample_size
    ).selectExpr(
        "dataset.raw_rows",
        "dataset.clean_rows_before_sampling",
        "dataset.model_sample_rows",
        "train_test_split.train_rows",
        "train_test_split.test_rows",
        "target_distribution.under_30_min",
        "target_distribution.long_30_plus_min",
        "dataset.long_trip_rate",
        "dataset.median_duration_min",
        "dataset.median_distance_miles",
        "model_inputs.numeric_features",
        "model_inputs.categorical_features",
        "model_inputs.target",
        "train_test_split.random_state",
        "logistic_regression.recall AS model_recall",
        "logistic_regression.roc_auc AS model_roc_auc",
    )


def fit_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the model on all clean trips, without a test split, and rank its coefficients."""
    model_store = ModelStore(
        spark, f"{output_folder(spark, output_dir)}/models", FEATURES
    )
    model_store.save(
        logistic.fit_logistic(
            TrainingSet.of(Inputs(spark, data_dir).clean_trips(), FEATURES)
        )
    )
    return rank_coefficients(model_store.load().terms)


def top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's 15 largest coefficients by magnitude, with the direction of their effect."""
    ranked_df = rank_coefficients(
        Inputs(spark, data_dir).table("model_terms"), "model_name"
    )
    return ranked_df.filter(F.col("rank") <= TOP_COEFFICIENTS).select(
        "model_name",
        "rank",
        "feature",
        "coefficient",
        "absolute_coefficient",
        "direction",
    )


def review_run_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample_size: int = QUICK_SAMPLE_SIZE,
) -> DataFrame:
    """Round-trip a run's audit and feature catalog through CSV, and label the audit's milestones.

    Also writes the raw, clean and sample counts to ``milestones.csv``.
    """
    report_dir = output_folder(spark, output_dir)
    audit_df = _audit(spark, data_dir, sample_size)
    catalog_df = feature_catalog(spark)
    write_csv(audit_df, f"{report_dir}/audit.csv")
    write_csv(catalog_df, f"{report_dir}/feature_catalog.csv")
    if (
        read_report(spark, report_dir, "feature_catalog").collect()
        != catalog_df.collect()
    ):
        raise OSError(
            f"the feature catalog in {report_dir} does not read back as it was written"
        )
    saved_audit_df = read_report(spark, report_dir, "audit")
    write_csv(milestone_counts(saved_audit_df), f"{report_dir}/milestones.csv")
    milestone_by_step = F.map_from_arrays(
        F.lit(list(_MILESTONES)), F.lit(list(_MILESTONES.values()))
    )
    return saved_audit_df.withColumn("milestone", milestone_by_step[F.col("step")])


def milestone_counts(audit_df: DataFrame) -> DataFrame:
    """Return one row of raw, clean and sample counts. Without sampling, the sample count equals the clean count."""
    count_exprs = (
        f"max(rows_after) FILTER (WHERE step = '{step}') AS {name}_rows"
        for step, name in _MILESTONES.items()
    )
    return audit_df.selectExpr(*count_exprs).withColumn(
        "sample_rows", F.coalesce("sample_rows", "clean_rows")
    )


def report_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return the audit steps shown in the written report, with formatted counts.

    Also writes the report's feature table to ``printed_features.csv``.
    """
    features_df = (
        feature_catalog(spark)
        .filter(F.col("column").isin(*_DISPLAY_FEATURES))
        .drop("source")
    )
    write_csv(features_df, f"{output_folder(spark, output_dir)}/printed_features.csv")
    display_steps_df = _audit(spark, data_dir, sample_size).filter(
        F.col("step").isin(*_DISPLAY_STEPS)
    )
    count_cols = (
        F.format_number(name, 0).alias(name) for name in ("rows_removed", "rows_after")
    )
    return display_steps_df.select("step", "description", *count_cols)


def _audit(spark: SparkSession, data_dir: str, sample_size: int) -> DataFrame:
    steps = cleaning_steps()
    return build_run_audit(
        count_remaining_trips(Inputs(spark, data_dir).trips(), steps),
        steps,
        sample_size,
    )
