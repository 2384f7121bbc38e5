"""Training run audits: the impact of late-arriving corrections and train-test leakage from duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.model.logistic import fit_logistic
from cabcast.model.training import COPIES_COLUMN, TrainingSet
from cabcast.operators import metrics
from cabcast.operators.parallel import run_concurrently
from cabcast.plans.inputs import Inputs
from cabcast.plans.run import read_report, train_on
from cabcast.sources.literals import literal_table
from cabcast.sources.outputs import overwrite_table
from cabcast.sources.tables import PICKUP
from cabcast.sources.workspace import materialize, output_folder
from cabcast.trips.cleaning import RAW_STEP, clean, cleaning_steps
from cabcast.trips.features import FEATURES, LABEL, SEED, cast_ids_to_string
from cabcast.trips.summaries import TEST_SHARE, split_for_training
from cabcast.trips.uploads import upsert_uploads, parse_uploads

_RUN_COMPARISON_SCHEMA = (
    "run string, raw_rows bigint, clean_rows bigint, long_trips bigint, train_rows bigint, test_rows bigint, "
    "model_inputs int, recall double, roc_auc double"
)
_LEAKAGE_SCHEMA = (
    "clean_rows bigint, repeated_rows bigint, test_rows bigint, leaked_rows bigint, expected_leaked_rows double, "
    "recall double, roc_auc double, unleaked_recall double, unleaked_roc_auc double"
)


def rerun_after_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the first month's clean table, reports and model, rerun with uploads applied, and compare the runs.

    Each trip's latest valid upload is upserted into the raw data, even if it would fail cleaning.
    The second run overwrites all outputs of the first. Each run's metrics are read back from its outputs.
    """
    inputs = Inputs(spark, data_dir)
    output_path = output_folder(spark, output_dir)
    trips = inputs.trips()
    uploads = parse_uploads(inputs.table("trip_uploads"))
    overwrite_table(
        uploads.filter("status != 'ok'").distinct(), f"{output_path}/unusable_uploads"
    )
    original_stats = _publish_run(trips, inputs.path("trips"), output_path)
    corrected_stats = _publish_run(
        upsert_uploads(trips, uploads),
        f"{inputs.path('trips')}, {inputs.path('trip_uploads')}",
        output_path,
    )
    return literal_table(
        spark,
        [
            {"run": "original", **original_stats},
            {"run": "corrected", **corrected_stats},
        ],
        _RUN_COMPARISON_SCHEMA,
    )


def split_leakage_review(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Count test rows that have a duplicate in the training set, and evaluate the model with and without them.

    Duplicates share the same pickup time, features and label. ``expected_leaked_rows`` assumes rows are
    assigned independently at random, so a large deviation means duplicates were assigned together.
    """
    split_trips = split_for_training(Inputs(spark, data_dir).clean_trips(), seed)
    split_count_aggs = (
        F.count_if(F.col("split") == split).alias(split) for split in ("train", "test")
    )
    deduplicated_trips = materialize(
        split_trips.groupBy(PICKUP, *FEATURES.names, LABEL)
        .agg(F.count("*").alias("n"), *split_count_aggs)
        .drop(PICKUP)
    )
    test_fraction = float(TEST_SHARE)
    leakage_counts = deduplicated_trips.selectExpr(
        "sum(n) AS clean_rows",
        "sum(if(n > 1, n, 0)) AS repeated_rows",
        "sum(test) AS test_rows",
        "sum(if(train > 0, test, 0)) AS leaked_rows",
        f"sum(n * {test_fraction}D * (1 - pow({test_fraction}D, n - 1))) AS expected_leaked_rows",
    )
    train_df, test_df = (
        deduplicated_trips.filter(f"{split} > 0").withColumn(
            COPIES_COLUMN, F.col(split)
        )
        for split in ("train", "test")
    )
    scored_trips = fit_logistic(TrainingSet.of_compacted(train_df, FEATURES)).score(
        test_df
    )
    subsets = scored_trips.withColumn(
        "prefix", F.expr("explode(if(train > 0, array(''), array('', 'unleaked_')))")
    )
    evaluation = metrics.evaluate(
        subsets, LABEL, ["prefix"], COPIES_COLUMN, for_report=True
    )
    metric_rows = evaluation.select("prefix", *metrics.headline_metrics()).collect()
    metric_values = {
        row.prefix + name: row[name]
        for row in metric_rows
        for name in ("recall", "roc_auc")
    }
    return literal_table(
        spark,
        [{"unleaked_recall": 0.0, **leakage_counts.first().asDict(), **metric_values}],
        _LEAKAGE_SCHEMA,
    )


def _publish_run(raw_trips: DataFrame, source: str, output_path: str) -> dict:
    spark = raw_trips.sparkSession
    reports_dir = f"{output_path}/reports"
    summary = train_on(
        raw_trips, source, reports_dir, f"{output_path}/models", sample_size=0
    ).first()
    clean_trips = overwrite_table(
        cast_ids_to_string(clean(raw_trips, cleaning_steps())),
        f"{output_path}/clean_trips",
    )
    row_counts, raw_audit_row, model_input_count = run_concurrently(
        spark,
        clean_trips.selectExpr(
            "count(*) AS clean_rows", f"sum({LABEL}) AS long_trips"
        ).first,
        read_report(spark, reports_dir, "audit")
        .filter(F.col("step") == RAW_STEP.name)
        .first,
        read_report(spark, reports_dir, "coefficients").count,
    )
    training_stats = (
        summary.train_test_split.asDict() | summary.logistic_regression.asDict()
    )
    return {
        "raw_rows": raw_audit_row.rows_before,
        "model_inputs": model_input_count,
        **row_counts.asDict(),
        **training_stats,
    }
