"""Jobs that clean the first month's trips and report on data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions.numbers import nan_to_null
from cabcast.operators import rules
from cabcast.operators.profiling import column_profile
from cabcast.plans.inputs import Inputs
from cabcast.sources.outputs import overwrite_table
from cabcast.sources.reports import write_csv
from cabcast.sources.tables import DROPOFF, PICKUP, TRIP_COLUMNS, as_raw_table
from cabcast.sources.workspace import output_folder
from cabcast.trips.cleaning import (
    RATE_CODE_STEP,
    clean,
    cleaning_steps,
    rejected,
    with_duration,
    write_clean,
)
from cabcast.trips.features import (
    DURATION,
    FEATURES,
    LABEL,
    feature_catalog,
    cast_ids_to_string,
    is_long,
)
from cabcast.trips.requests import TRAINING_RANGE_STEPS, with_pickup_time
from cabcast.trips.summaries import describe_groups


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that pass all nine rules, with duration, time and airport features and the long-trip label."""
    return cast_ids_to_string(Inputs(spark, data_dir).clean_trips())


def preprocess_with_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean table and its feature catalog, and return how many rows each step removed."""
    raw_df = Inputs(spark, data_dir).trips()
    output_path = output_folder(spark, output_dir)
    audit_df = write_clean(
        raw_df,
        cleaning_steps(),
        lambda df: overwrite_table(df, f"{output_path}/clean_trips"),
    )
    write_csv(feature_catalog(spark), f"{output_path}/feature_catalog.csv")
    return audit_df


def rejected_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected trips, each with its first failed rule, to a quarantine table and return that table."""
    rejected_df = as_raw_table(
        rejected(Inputs(spark, data_dir).trips(), cleaning_steps())
    )
    return overwrite_table(
        rejected_df, f"{output_folder(spark, output_dir)}/rejected_trips"
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of each raw monthly file to help choose cleaning rules."""
    numeric_cols = [
        name for name, dtype in TRIP_COLUMNS.items() if dtype != "timestamp_ntz"
    ]
    return column_profile(
        Inputs(spark, data_dir).all_trips(), numeric_cols, ["file_month"]
    )


def rule_failure_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rules reject the same trips, and how many rows dropping one or two rules would recover."""
    return rules.failure_overlap(
        with_duration(Inputs(spark, data_dir).trips()), cleaning_steps()
    )


def vendor_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected row counts and the top failure reason per vendor and pickup date, to find broken meter feeds."""
    step_counts_df = (
        with_duration(Inputs(spark, data_dir).trips())
        .groupBy(
            F.col(PICKUP).cast("date").alias("pickup_date"),
            F.col("vendorid").try_cast("int").alias("vendorid"),
            rules.first_failure(cleaning_steps()).alias("step"),
        )
        .count()
        .selectExpr("*", "if(step IS NULL, 0, count) AS rejected")
    )
    return step_counts_df.groupBy("pickup_date", "vendorid").agg(
        F.sum("count").alias("raw_rows"),
        F.sum("rejected").alias("rejected_rows"),
        F.expr("sum(rejected) / sum(count) AS rejected_share"),
        F.expr("min_by(step, struct(-rejected, step)) AS top_step"),
        F.max("rejected").alias("top_step_rows"),
    )


def ratecode_artifact_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile trips by rate code with that rule disabled, to check whether nonstandard codes would bias the model."""
    other_steps = [step for step in cleaning_steps() if step != RATE_CODE_STEP]
    trips_df = (
        with_duration(Inputs(spark, data_dir).trips())
        .filter(rules.passes_all(other_steps))
        .withColumns(
            {"ratecodeid": nan_to_null("ratecodeid"), LABEL: is_long(F.col(DURATION))}
        )
    )
    return describe_groups(trips_df, ["ratecodeid"]).selectExpr(
        "ratecodeid",
        f"({RATE_CODE_STEP.condition}) IS TRUE AS is_standard",
        "trips",
        "long_trip_rate",
        "median_distance_miles",
        "median_duration_min",
    )


def repeats_and_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and refunded clean trips per monthly file, and compute the long-trip rate without them.

    No cleaning rule detects either case. A duplicate matches another record on timestamps, features, fare and
    total. A refund matches too, but with negated amounts: cleaning removes it and keeps the original charge.
    """
    amount_cols = ("fare_amount", "total_amount")
    normalized_amounts = {
        name: F.expr(f"if(fare_amount < 0, -{name}, {name})") for name in amount_cols
    }
    records_df = (
        Inputs(spark, data_dir)
        .all_trips()
        .withColumns({"is_refund": F.expr("fare_amount < 0"), **normalized_amounts})
    )
    deduplicated_df = (
        clean(records_df, cleaning_steps(month=None))
        .groupBy(
            "file_month",
            PICKUP,
            DROPOFF,
            *FEATURES.ids,
            "trip_distance",
            "passenger_count",
            *amount_cols,
            LABEL,
        )
        .agg(
            F.expr("count_if(NOT is_refund) AS charges"),
            F.bool_or("is_refund").alias("refunded"),
        )
        .filter("charges > 0")
    )
    return deduplicated_df.groupBy("file_month").agg(
        F.sum("charges").alias("clean_rows"),
        F.expr("sum(charges - 1) AS repeated_rows"),
        F.count_if("refunded").alias("refunded_trips"),
        F.expr(f"sum(charges * {LABEL}) / sum(charges) AS long_trip_rate"),
        F.expr(f"avg({LABEL}) FILTER (WHERE NOT refunded) AS net_long_trip_rate"),
    )


def request_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per rule, the requests outside the ranges the model was trained on."""
    requests_df = with_pickup_time(Inputs(spark, data_dir).table("trip_requests"))
    return rules.audit(requests_df, TRAINING_RANGE_STEPS).drop("description")
