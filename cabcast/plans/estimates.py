"""Single-scan approximate aggregations over years of trips. Each task emits only a fixed-size partial aggregate."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcast.operators.metrics import bounded_auc
from cabcast.plans.inputs import Inputs
from cabcast.sources.literals import literal_table
from cabcast.sources.tables import PICKUP
from cabcast.trips.features import DURATION, LABEL, ROUTE

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group's row count divided by this value.
_RANK_ACCURACY = 2000
# HyperLogLog sketches with 2 ** 14 registers estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14
MAX_AUC_RANGE = 0.004
MIN_ROUTE_SHARE = 0.005


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 duration and distance per month and pickup zone; a null zone means all zones."""
    measures = (DURATION, "trip_distance")
    quantiles_df = (
        Inputs(spark, data_dir)
        .all_clean_trips()
        .groupingSets(
            [["file_month", "pulocationid"], ["file_month"]],
            "file_month",
            "pulocationid",
        )
        .agg(
            F.count("*").alias("trips"),
            *(
                F.percentile_approx(
                    name, list(QUANTILES.values()), _RANK_ACCURACY
                ).alias(name)
                for name in measures
            ),
        )
    )
    unpivoted_df = quantiles_df.unpivot(
        ["file_month", "pulocationid", "trips"], list(measures), "measure", "estimates"
    )
    quantile_cols = (
        F.get("estimates", index).alias(name) for index, name in enumerate(QUANTILES)
    )
    return unpivoted_df.select(
        "file_month", "pulocationid", "measure", "trips", *quantile_cols
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the saved model's ROC-AUC per month and overall (null month), within a guaranteed range of 0.004."""
    month_rollup = F.expr("explode(array(file_month, NULL))")
    scored_df = (
        Inputs(spark, data_dir)
        .scored_later_trips()
        .withColumn("file_month", month_rollup)
    )
    auc_df = bounded_auc(
        scored_df, LABEL, ["file_month"], str(MAX_AUC_RANGE)
    ).selectExpr(
        "file_month",
        "positives + negatives AS trips",
        "positives AS long_trips",
        "roc_auc",
        "auc_low",
        "auc_high",
    )
    return (
        literal_table(spark, [{"trips": 0, "long_trips": 0}], auc_df.schema)
        if auc_df.isEmpty()
        else auc_df
    )


def approx_route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of (route, weekday, hour) combinations."""
    combination_hash = F.xxhash64(*ROUTE, "pickup_dayofweek", "pickup_hour")
    daily_df = (
        Inputs(spark, data_dir)
        .all_clean_trips()
        .groupBy(F.col(PICKUP).cast("date").alias("pickup_date"))
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(combination_hash, _SKETCH_BITS).alias("sketch"),
        )
    )
    # This unpartitioned window runs in a single task, but each day is already reduced to a sketch of a few kilobytes.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("pickup_date"))
    return daily_df.select(
        "pickup_date",
        "trips",
        F.hll_sketch_estimate("sketch").alias("day_situations"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_situations"),
    )


def approx_long_trip_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that each account for at least 0.5% of all long trips.

    With at most 265 x 265 routes, counting them all is as cheap as a sketch, so the counts are exact.
    """
    long_trips_df = Inputs(spark, data_dir).all_clean_trips().filter(F.col(LABEL) == 1)
    return (
        long_trips_df.groupBy(*ROUTE)
        .agg(F.count("*").alias("long_trips"))
        .withColumn("all_long_trips", F.sum("long_trips").over(Window.partitionBy()))
        .filter(F.col("long_trips") / F.col("all_long_trips") >= MIN_ROUTE_SHARE)
    )
