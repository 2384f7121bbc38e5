"""Training pipeline: clean, sample, split, fit, evaluate, and write the reports and the model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cabcast.model.linear import LinearModel, ModelStore, rank_coefficients
from cabcast.model.logistic import fit_logistic
from cabcast.model.training import TrainingSet
from cabcast.operators import metrics
from cabcast.operators.lookup import collect_aggregate, materialize_aggregate
from cabcast.operators.parallel import run_concurrently, map_concurrently
from cabcast.operators.sampling import exact_sample
from cabcast.sources.files import Location
from cabcast.sources.literals import literal_table
from cabcast.sources.reports import read_csv, read_json, write_csv, write_json
from cabcast.sources.tables import read_trips
from cabcast.sources.workspace import cached, shared_folder
from cabcast.trips import summaries
from cabcast.trips.cleaning import (
    FIRST_MONTH,
    clean,
    cleaning_steps,
    count_remaining_trips,
    build_run_audit,
)
from cabcast.trips.features import (
    CATALOG_SCHEMA,
    FEATURES,
    LABEL,
    LONG_TRIP_MINUTES,
    SEED,
    feature_catalog,
)
from cabcast.trips.summaries import (
    BASELINE_NAME,
    LOGISTIC_NAME,
    MODELING_COLUMNS,
    SAMPLE_SIZE,
    SHORT_CLASS_NAMES,
)

TOP_COEFFICIENTS = 15

_COEFFICIENTS = "feature string, coefficient double, absolute_coefficient double, direction string, rank int"
# CSV report schemas, keyed by path relative to the report directory.
REPORT_SCHEMAS = {
    "audit": "step string, description string, rows_before bigint, rows_after bigint, rows_removed bigint, "
    "step_removed_pct double, retained_pct_of_raw double",
    "feature_catalog": CATALOG_SCHEMA,
    "metrics": "model string, accuracy double, precision double, recall double, f1 double, roc_auc double",
    "class_distribution": "target_value int, label string, rows bigint, share double, class_weight double",
    "coefficients": _COEFFICIENTS,
    "charts/duration_histogram": "bin int, bin_start double, bin_end double, trips bigint",
    "charts/distance_duration_points": "trip_distance double, trip_duration_min double, long_trip int",
    "charts/hourly_rate": "pickup_hour int, trips bigint, long_trip_rate double",
    "charts/confusion_matrix": "actual int, predicted int, actual_label string, predicted_label string, rows bigint",
    "charts/top_coefficients": _COEFFICIENTS,
}

_SUMMARY_FILE = "run_summary.json"
_METRICS = "struct<accuracy: double, precision: double, recall: double, f1: double, roc_auc: double>"
SUMMARY_SCHEMA = f"""
    dataset struct<source: string, raw_rows: bigint, clean_rows_before_sampling: bigint, model_sample_rows: bigint,
                   long_trip_rate: double, median_duration_min: double, median_distance_miles: double>,
    target_distribution struct<under_30_min: bigint, long_30_plus_min: bigint, long_trip_rate: double>,
    model_inputs struct<numeric_features: array<string>, categorical_features: array<string>,
                        target: string, positive_class: string>,
    train_test_split struct<split_method: string, random_state: int, train_rows: bigint, test_rows: bigint,
                            train_long_trip_rate: double, test_long_trip_rate: double>,
    baseline_most_frequent {_METRICS},
    logistic_regression {_METRICS},
    classification_report array<struct<label: string, precision: double, recall: double, f1: double, support: bigint>>
"""


@dataclass(frozen=True)
class _TestedModel:
    """A model fitted on the training split, with its coefficients and test metrics."""

    model: LinearModel
    coefficients: DataFrame
    evaluation: DataFrame
    comparison: DataFrame

    @classmethod
    def of(cls, split_df: DataFrame) -> "_TestedModel":
        training_set = TrainingSet.of(split_df.filter("split = 'train'"), FEATURES)
        model = fit_logistic(training_set)
        evaluation_df, coefficients_df = run_concurrently(
            split_df.sparkSession,
            lambda: metrics.evaluate(
                model.score(split_df.filter("split = 'test'")), LABEL, for_report=True
            ),
            lambda: collect_aggregate(
                rank_coefficients(model.terms)
                .filter("rank IS NOT NULL")
                .orderBy("rank")
            ),
        )
        short_count, long_count = training_set.encoder.class_sizes
        comparison_df = metrics.compare_with_constant_baseline(
            evaluation_df, LOGISTIC_NAME, BASELINE_NAME, int(long_count > short_count)
        )
        return cls(model, coefficients_df, evaluation_df, comparison_df)


@dataclass(frozen=True)
class _SampleProfile:
    """Summary statistics for the trips in the train and test splits."""

    figures: DataFrame
    histogram: DataFrame
    hourly: DataFrame
    sides: DataFrame

    @classmethod
    def of(cls, split_df: DataFrame, seed: int) -> "_SampleProfile":
        counts_df = materialize_aggregate(summaries.compute_split_counts(split_df))
        hourly_counts_df = counts_df.filter("split IS NOT NULL").coalesce(1)
        return cls(
            collect_aggregate(summaries.compute_summary_stats(counts_df, "copies")),
            collect_aggregate(
                summaries.compute_duration_histogram(
                    counts_df, weight="copies"
                ).orderBy("bin")
            ),
            collect_aggregate(
                summaries.hourly_rate(hourly_counts_df, "copies").orderBy("pickup_hour")
            ),
            collect_aggregate(
                summaries.describe_split(hourly_counts_df, seed, "copies")
            ),
        )


def run_training(
    spark: SparkSession,
    input_path: str,
    report_dir: str,
    model_dir: str,
    sample_size: int = SAMPLE_SIZE,
    month: str = FIRST_MONTH,
    seed: int = SEED,
) -> DataFrame:
    """Read the trip file for ``month`` and pass it to ``train_on``."""
    return train_on(
        read_trips(spark, input_path),
        input_path,
        report_dir,
        model_dir,
        sample_size,
        month,
        seed,
    )


def train_on(
    raw_df: DataFrame,
    source: str,
    report_dir: str,
    model_dir: str,
    sample_size: int = SAMPLE_SIZE,
    month: str = FIRST_MONTH,
    seed: int = SEED,
) -> DataFrame:
    """Train on the raw trips for ``month`` from ``source``, and return the saved run summary.

    Uses ``sample_size`` clean trips, or all of them if it is 0. Existing reports in ``report_dir``
    and the current model in ``model_dir`` are overwritten only after everything has been computed.
    The model is saved last, so a saved model always has its reports.
    """
    spark = raw_df.sparkSession
    steps = cleaning_steps(month)
    step_counts_df = collect_aggregate(count_remaining_trips(raw_df, steps))
    raw_count, *_, clean_count = step_counts_df.first().survivors
    sample_count = min(sample_size or clean_count, clean_count)
    with cached(
        exact_sample(
            clean(raw_df, steps), sample_size, seed, MODELING_COLUMNS, total=clean_count
        )
    ) as sample_df:
        split_df = summaries.split_for_training(sample_df, seed)
        tested_model, profile, chart_points_df = run_concurrently(
            spark,
            lambda: _TestedModel.of(split_df),
            lambda: _SampleProfile.of(split_df, seed),
            lambda: collect_aggregate(
                summaries.sample_chart_points(sample_df, seed=seed, total=sample_count)
            ),
        )

    reports = {
        "audit": build_run_audit(step_counts_df, steps, sample_size),
        "feature_catalog": feature_catalog(spark),
        "metrics": tested_model.comparison,
        "class_distribution": summaries.class_distribution(profile.figures),
        "coefficients": tested_model.coefficients,
        "charts/duration_histogram": profile.histogram,
        "charts/distance_duration_points": chart_points_df,
        "charts/hourly_rate": profile.hourly,
        "charts/confusion_matrix": metrics.confusion_table(
            tested_model.evaluation, SHORT_CLASS_NAMES
        ),
        "charts/top_coefficients": tested_model.coefficients.filter(
            F.col("rank") <= TOP_COEFFICIENTS
        ),
    }
    dataset_info = {
        "source": source,
        "raw_rows": raw_count,
        "clean_rows_before_sampling": clean_count,
    }
    summary_path = f"{report_dir}/{_SUMMARY_FILE}"
    run_concurrently(
        spark,
        lambda: write_json(
            literal_table(
                spark,
                [_build_run_summary(dataset_info, profile, tested_model)],
                SUMMARY_SCHEMA,
            ),
            summary_path,
        ),
        lambda: map_concurrently(
            spark,
            lambda name: write_csv(reports[name], f"{report_dir}/{name}.csv"),
            reports,
        ),
    )
    ModelStore(spark, model_dir, FEATURES).save(tested_model.model)
    return read_run_summary(spark, report_dir)


def read_report(spark: SparkSession, report_dir: str, name: str) -> DataFrame:
    """Read a report listed in ``REPORT_SCHEMAS`` from the latest run in ``report_dir``."""
    return read_csv(spark, f"{report_dir}/{name}.csv", REPORT_SCHEMAS[name])


def read_run_summary(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read the nested summary of the latest run in ``report_dir``."""
    return read_json(spark, f"{report_dir}/{_SUMMARY_FILE}", SUMMARY_SCHEMA)


def read_model_summary(model: LinearModel, report_dir: str) -> Row | None:
    """Return the run summary for ``model``, or None if the reports are missing or describe another model."""
    spark = model.terms.sparkSession
    if not all(
        Location(spark, f"{report_dir}/{name}").is_file()
        for name in (_SUMMARY_FILE, "coefficients.csv")
    ):
        return None
    coefficient_dfs = (
        read_report(spark, report_dir, "coefficients"),
        rank_coefficients(model.terms).filter("rank > 0"),
    )
    report_coefs, model_coefs = (
        dict(df.select("feature", "coefficient").collect()) for df in coefficient_dfs
    )
    return (
        read_run_summary(spark, report_dir).first()
        if report_coefs == model_coefs
        else None
    )


def run_folders(
    spark: SparkSession, input_path: str, output_dir: str | None
) -> tuple[str, str]:
    """Return the report and model directories for an unsampled run on ``input_path``.

    Without ``output_dir``, they are placed in the shared directory, keyed by the trip file's fingerprint.
    """
    base_dir = (
        output_dir
        or f"{shared_folder(spark)}/trained/{Location(spark, input_path).fingerprint()}"
    )
    return f"{base_dir}/reports", f"{base_dir}/models"


def _build_run_summary(
    dataset_info: dict, profile: _SampleProfile, tested_model: _TestedModel
) -> dict:
    sample_stats = profile.figures.first()
    metrics_by_model = {
        row.model: row.asDict() for row in tested_model.comparison.collect()
    }
    class_report_df = metrics.class_report(tested_model.evaluation, SHORT_CLASS_NAMES)
    return {
        "dataset": {
            **dataset_info,
            "model_sample_rows": sample_stats.trips,
            **sample_stats.asDict(),
        },
        "target_distribution": {
            "under_30_min": sample_stats.trips - sample_stats.long_trips,
            "long_30_plus_min": sample_stats.long_trips,
            "long_trip_rate": sample_stats.long_trip_rate,
        },
        "model_inputs": {
            "numeric_features": FEATURES.numeric,
            "categorical_features": FEATURES.ids,
            "target": LABEL,
            "positive_class": f"a trip of {LONG_TRIP_MINUTES} minutes or more",
        },
        "train_test_split": profile.sides.first().asDict(),
        "baseline_most_frequent": metrics_by_model[BASELINE_NAME],
        "logistic_regression": metrics_by_model[LOGISTIC_NAME],
        "classification_report": [row.asDict() for row in class_report_df.collect()],
    }
