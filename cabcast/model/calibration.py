"""Probability calibration for the inflated scores of a class-balanced model."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.operators.metrics import threshold_counts
from cabcast.sources.workspace import cached, materialize


def fit_sigmoid(scored_df: DataFrame, label_col: str) -> tuple[float, float] | None:
    """Return the maximum-likelihood slope and intercept of ``sigmoid(slope * margin + intercept)`` (Platt scaling).

    Return None if the two classes' margins do not overlap, since there is then no unique finite solution.
    """
    with cached(scored_df.select("margin", label_col)) as df:
        ranges = (
            df.groupBy(label_col)
            .agg(F.min("margin").alias("low"), F.max("margin").alias("high"))
            .collect()
        )
        if len(ranges) < 2 or not (
            ranges[0].low < ranges[1].high and ranges[1].low < ranges[0].high
        ):
            return None
        train_df = df.select(
            array_to_vector(F.array("margin")).alias("features"), label_col
        )
        model = GeneralizedLinearRegression(
            family="binomial", labelCol=label_col, maxIter=100, tol=1e-7
        ).fit(train_df)
    return float(model.coefficients[0]), model.intercept


def fit_isotonic(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Return ``rows``, ``positives`` and the isotonic (non-decreasing) ``calibrated_probability`` per rounded ``score``.

    Rows are aggregated by score first, which limits the regression to 1,000,001 points.
    """
    counts_df = threshold_counts(scored_df, label_col)
    points_df = materialize(
        counts_df.selectExpr(
            "threshold AS score", "positives + negatives AS rows", "positives"
        )
    )
    rates_df = points_df.withColumn("share", F.col("positives") / F.col("rows"))
    if points_df.isEmpty():
        return rates_df.withColumnRenamed("share", "calibrated_probability")
    isotonic = IsotonicRegression(
        featuresCol="score",
        labelCol="share",
        weightCol="rows",
        predictionCol="calibrated_probability",
    )
    return isotonic.fit(rates_df).transform(rates_df).drop("share")
