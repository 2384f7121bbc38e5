"""Profiling, sampling and train-test splits for the first month's clean trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcast.operators import sampling
from cabcast.plans.inputs import Inputs
from cabcast.trips import summaries
from cabcast.trips.features import DURATION, LABEL, SEED, cast_ids_to_string, is_long

_GRID_MINUTES = 5


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw and clean row counts, the long-trip rate, and the exact median duration and distance."""
    inputs = Inputs(spark, data_dir)
    # An unfiltered count reads no Parquet columns, so this does not scan the data a second time.
    raw_row_count = inputs.table("trips").count()
    return summaries.compute_summary_stats(inputs.clean_trips()).selectExpr(
        f"{raw_row_count}L AS raw_rows",
        "trips AS clean_rows",
        "long_trip_rate",
        *summaries.MEDIANS,
    )


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class imbalance as the count, share and balanced class weight of short and long trips."""
    return summaries.class_distribution(
        Inputs(spark, data_dir).clean_trips().agg(*summaries.build_trip_count_aggs())
    )


def hourly_long_trip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-trip rate per pickup hour."""
    return summaries.hourly_rate(Inputs(spark, data_dir).clean_trips())


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips in 60 equal-width bins between the minimum and maximum duration."""
    return summaries.compute_duration_histogram(Inputs(spark, data_dir).clean_trips())


def distance_duration_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of distance and duration for all clean trips, in bins of one mile by five minutes."""
    distance_bin = F.expr("int(floor(trip_distance)) AS miles_from")
    duration_bin = F.expr(
        f"int(floor({DURATION} / {_GRID_MINUTES})) * {_GRID_MINUTES} AS minutes_from"
    )
    bin_counts = (
        Inputs(spark, data_dir)
        .clean_trips()
        .groupBy(distance_bin, duration_bin)
        .agg(F.count("*").alias("trips"))
    )
    distance_bin_total = F.sum("trips").over(Window.partitionBy("miles_from"))
    return bin_counts.select(
        "miles_from",
        "minutes_from",
        is_long(F.col("minutes_from")).alias(LABEL),
        "trips",
        (F.col("trips") / distance_bin_total).alias("share_of_band"),
    )


def distance_duration_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20,000 trips for a scatter plot of duration against distance."""
    return summaries.sample_chart_points(Inputs(spark, data_dir).clean_trips())


def exact_sample(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = summaries.SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return a deterministic modeling sample of exactly ``sample_size`` clean trips; 0 keeps all trips."""
    return cast_ids_to_string(
        sampling.exact_sample(Inputs(spark, data_dir).clean_trips(), sample_size, seed)
    )


def sampled_hourly_rate(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = summaries.SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the hourly long-trip rate and its standard error from the modeling sample."""
    sample = sampling.exact_sample(
        Inputs(spark, data_dir).clean_trips(), sample_size, seed, ["pickup_hour", LABEL]
    )
    return summaries.hourly_rate(sample).selectExpr(
        "pickup_hour",
        "trips AS sample_trips",
        "long_trip_rate",
        "sqrt(long_trip_rate * (1 - long_trip_rate) / trips) AS standard_error",
    )


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split the model inputs into exactly 80% training and 20% test rows, stratified by the long-trip label."""
    return cast_ids_to_string(
        summaries.split_for_training(Inputs(spark, data_dir).clean_trips(), seed).drop(
            DURATION
        )
    )


def split_summary(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Report the row counts and long-trip rates of the training and test sets."""
    return summaries.describe_split(stratified_split(spark, data_dir, seed), seed)
