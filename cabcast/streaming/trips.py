"""Streaming jobs that clean and monitor completed trips as their files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions.times import format_month
from cabcast.operators.metrics import CONFUSION_CELLS, confusion_counts
from cabcast.operators.rules import build_audit
from cabcast.sources.tables import PICKUP, conform_trips
from cabcast.streaming.runner import Pace, StreamJob, AggregationJob
from cabcast.trips.cleaning import (
    clean,
    cleaning_steps,
    count_remaining_trips,
    rejected,
)
from cabcast.trips.features import LABEL, cast_ids_to_string
from cabcast.trips.summaries import long_trip_rate, build_trip_count_aggs
from cabcast.trips.surroundings import with_borough


def stream_clean_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Append valid trips to the month-partitioned clean table, quarantine the rest, and return the clean table."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    trips = read_trip_stream(job)
    steps = cleaning_steps(month=None)
    valid_df = cast_ids_to_string(clean(trips, steps))
    valid_df = valid_df.selectExpr(*valid_df.drop("file_month").columns, "file_month")
    job.run(
        job.append("clean_trip_log", valid_df, "file_month"),
        job.append("rejected_trip_log", rejected(trips, steps)),
    )
    return job.read_log("clean_trip_log", valid_df)


def stream_cleaning_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Maintain the twelve-step cleaning audit for each month."""
    job = AggregationJob(spark, data_dir, output_dir, pace)
    steps = cleaning_steps(month=None)
    audit = build_audit(
        count_remaining_trips(read_trip_stream(job), steps, ["file_month"]), steps
    ).drop("description")
    return job.keep_totals("cleaning_audit", audit, "file_month")


def stream_long_trip_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Maintain the long-trip rate per borough over a one-hour window that slides every 15 minutes."""
    job = AggregationJob(spark, data_dir, output_dir, pace)
    trips = clean(conform_trips(job.arrivals("trips")), cleaning_steps())
    windowed_rates = (
        with_borough(trips, job.inputs.table("zones"))
        .groupBy(F.window(PICKUP, "1 hour", "15 minutes"), "borough")
        .agg(*build_trip_count_aggs())
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "borough",
            "trips",
            "long_trips",
        )
        .select("*", long_trip_rate(), format_month("window_start").alias("month"))
    )
    return job.keep_totals("long_trip_rate", windowed_rates, "month").drop("month")


def stream_model_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Maintain daily model drift metrics: confusion counts, recall, mean score and trips with unseen ids."""
    job = AggregationJob(spark, data_dir, output_dir, pace)
    model = job.inputs.current_model()
    daily_metrics = (
        model.with_unseen_flag(
            model.score(clean(read_trip_stream(job), cleaning_steps(month=None)))
        )
        .groupBy(F.col(PICKUP).cast("date").alias("pickup_date"))
        .agg(
            *confusion_counts(LABEL),
            F.avg("score").alias("mean_score"),
            F.count_if("has_unseen_id").alias("unseen_trips"),
        )
        .selectExpr(
            "pickup_date",
            *CONFUSION_CELLS,
            "try_divide(tp, tp + fn) AS recall",
            "mean_score",
            "unseen_trips",
        )
        .withColumn("month", format_month("pickup_date"))
    )
    return job.keep_totals("model_monitor", daily_metrics, "month").drop("month")


def read_trip_stream(job: StreamJob) -> DataFrame:
    """Stream raw trips from the monthly files after the first month."""
    return conform_trips(job.arrivals("later_trips"), "file_month")
