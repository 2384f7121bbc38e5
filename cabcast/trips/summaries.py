"""Samples, splits and summaries of clean trips, shared by the training run and the standalone reports.

The optional ``weight`` argument names a frequency weight column: the number of trips each row represents.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.functions.numbers import round_half_up
from cabcast.functions.times import MICROS_PER_MINUTE, MICROS_PER_SECOND
from cabcast.operators.metrics import REPORT_DECIMALS
from cabcast.operators.profiling import histogram
from cabcast.operators.quantiles import Quantile, exact_quantiles
from cabcast.operators.sampling import exact_sample, stratified_split
from cabcast.sources.tables import PICKUP
from cabcast.trips.features import DURATION, FEATURES, LABEL, SEED

SAMPLE_SIZE = 120_000
TEST_SHARE = Fraction(1, 5)
CHART_POINTS = 20_000
HISTOGRAM_BINS = 60
# Columns selected for a training run. The duration is only used for charts, never as a model feature.
MODELING_COLUMNS = (PICKUP, *FEATURES.names, LABEL, DURATION)

# Display names for reports; the tuples are indexed by class (0 or 1).
SPLIT_METHOD = "80/20 stratified train-test split"
CLASS_NAMES = ("Under 30 minutes", "30+ minutes")
SHORT_CLASS_NAMES = ("Under 30 min", "30+ min")
BASELINE_NAME = "Most frequent baseline"
LOGISTIC_NAME = "Balanced logistic regression"

MEDIANS = {
    "median_duration_min": Quantile(DURATION),
    "median_distance_miles": Quantile("trip_distance"),
}


def build_trip_count_aggs(weight: str | None = None) -> list[Column]:
    """Build the aggregate expressions for ``trips`` and ``long_trips``."""
    if weight:
        return [
            F.expr(f"sum({weight}) AS trips"),
            F.expr(f"sum({weight} * {LABEL}) AS long_trips"),
        ]
    return [F.expr("count(*) AS trips"), F.expr(f"count_if({LABEL} = 1) AS long_trips")]


def long_trip_rate() -> Column:
    """Return the unrounded ratio of ``long_trips`` to ``trips``, or null if there are no trips."""
    return F.expr("try_divide(long_trips, trips) AS long_trip_rate")


def describe_groups(
    trips: DataFrame,
    keys: Sequence[str],
    weight: str | None = None,
    **quantiles: Quantile,
) -> DataFrame:
    """Compute ``trips``, ``long_trips``, the long-trip rate, exact medians and any extra ``quantiles`` per group."""
    sum_exprs = {
        "trips": f"nvl2({LABEL}, {weight or 1}, 0)",
        "long_trips": f"{weight or 1} * {LABEL}",
    }
    return exact_quantiles(trips, keys, MEDIANS | quantiles, sum_exprs, weight).select(
        "*", long_trip_rate()
    )


def compute_summary_stats(trips: DataFrame, weight: str | None = None) -> DataFrame:
    """Return one row with ``trips``, ``long_trips``, and the long-trip rate and medians rounded for reporting."""
    decimals = dict.fromkeys(MEDIANS, 2) | {"long_trip_rate": REPORT_DECIMALS}
    stats = describe_groups(trips, [], weight)
    return stats.withColumns(
        {name: round_half_up(name, decimals[name]) for name in decimals}
    )


def class_distribution(counts: DataFrame) -> DataFrame:
    """Unpivot one row of ``build_trip_count_aggs`` results into per-class counts, shares and balanced weights."""
    class_counts = counts.selectExpr(
        "trips",
        "stack(2, 0, trips - long_trips, 1, long_trips) AS (target_value, rows)",
    )
    return class_counts.select(
        "target_value",
        F.get(F.lit(list(CLASS_NAMES)), "target_value").alias("label"),
        "rows",
        round_half_up(F.try_divide("rows", "trips"), REPORT_DECIMALS).alias("share"),
        F.expr("try_divide(trips, 2 * rows) AS class_weight"),
    )


def hourly_rate(trips: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute the trip count and long-trip rate for each pickup hour present in the data."""
    return (
        trips.groupBy("pickup_hour")
        .agg(*build_trip_count_aggs(weight))
        .select("pickup_hour", "trips", long_trip_rate())
    )


def compute_duration_histogram(
    trips: DataFrame, bins: int = HISTOGRAM_BINS, weight: str | None = None
) -> DataFrame:
    """Count trips in equal-width duration bins, with bin edges in minutes."""
    duration_micros = F.floor(F.col(DURATION) * MICROS_PER_MINUTE + 0.5)
    bin_counts = histogram(
        trips,
        duration_micros,
        bins,
        unit=MICROS_PER_MINUTE,
        grain=MICROS_PER_SECOND,
        weight=weight,
    )
    return bin_counts.withColumnRenamed("rows", "trips")


def sample_chart_points(
    trips: DataFrame,
    size: int = CHART_POINTS,
    seed: int = SEED,
    total: int | None = None,
) -> DataFrame:
    """Sample distance, duration and label for plotting. Pass the row count as ``total`` to avoid a count action."""
    return exact_sample(
        trips.select("trip_distance", DURATION, LABEL), size, seed, total=total
    )


def split_for_training(trips: DataFrame, seed: int = SEED) -> DataFrame:
    """Select the ``MODELING_COLUMNS`` and add a ``split`` column ('train' or 'test'), stratified by label."""
    return stratified_split(trips.select(*MODELING_COLUMNS), LABEL, TEST_SHARE, seed)


def compute_split_counts(split_trips: DataFrame) -> DataFrame:
    """Count rows as ``copies`` by duration, by distance and by (split, label, hour) in one pass; unused keys are null."""
    grouping_sets = [["split", LABEL, "pickup_hour"], [DURATION], ["trip_distance"]]
    keys = (key for grouping_set in grouping_sets for key in grouping_set)
    return split_trips.groupingSets(grouping_sets, *keys).agg(
        F.count("*").alias("copies")
    )


def describe_split(
    split_trips: DataFrame, seed: int = SEED, weight: str | None = None
) -> DataFrame:
    """Return one row with the row counts and long-trip rates of the train and test sets."""
    weight_exprs = {
        split: f"if(split = '{split}', {weight or 1}, 0)" for split in ("train", "test")
    }
    rates = {
        split: F.expr(f"try_divide(sum({expr} * {LABEL}), sum({expr}))")
        for split, expr in weight_exprs.items()
    }
    return split_trips.agg(
        F.lit(SPLIT_METHOD).alias("split_method"),
        F.lit(seed).alias("random_state"),
        *(
            F.expr(f"coalesce(sum({expr}), 0) AS {split}_rows")
            for split, expr in weight_exprs.items()
        ),
        *(
            round_half_up(rate, REPORT_DECIMALS).alias(f"{split}_long_trip_rate")
            for split, rate in rates.items()
        ),
    )
