"""Distributions of numeric columns: value counts, column profiles, histograms and drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cabcast.functions.numbers import finite_or_null
from cabcast.operators.lookup import materialize_aggregate

# Pseudocount added to every bin before comparing proportions, so that an empty bin has a finite logarithm.
_SMOOTHING = 0.5


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count ``rows`` per distinct value of several numeric columns, including nulls, in one pass.

    Each value is returned as the double ``value`` and, for integer columns, also as the exact bigint
    ``whole``. ``weight`` names an optional frequency weight column.
    """
    integer_cols = {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }
    stack_args = ", ".join(
        f"{i}, double({name}), bigint({name if name in integer_cols else 0})"
        for i, name in enumerate(columns)
    )
    return (
        df.selectExpr(
            *keys,
            f"{weight or 1} AS _weight",
            f"stack({len(columns)}, {stack_args}) AS (_place, value, whole)",
        )
        .groupBy(*keys, "_place", "value", "whole")
        .agg(F.sum("_weight").alias("rows"))
        .select(
            *keys,
            F.get(F.lit(list(columns)), "_place").alias("column_name"),
            "value",
            "whole",
            "rows",
        )
    )


def column_profile(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Profile columns per group: null, non-finite, zero and negative counts, and exact statistics of finite values."""
    counts = value_counts(df, columns, keys).withColumn(
        "finite", finite_or_null(F.col("value"))
    )
    conditions = {
        "total_rows": "true",
        "null_rows": "value IS NULL",
        "nonfinite_rows": "value IS NOT NULL AND finite IS NULL",
        "zero_rows": "finite = 0",
        "negative_rows": "finite < 0",
    }
    return counts.groupBy(*keys, "column_name").agg(
        *(
            F.expr(f"sum(if({cond}, rows, 0)) AS {name}")
            for name, cond in conditions.items()
        ),
        F.count("finite").alias("distinct_values"),
        F.min("finite").alias("min_value"),
        F.max("finite").alias("max_value"),
        F.expr(
            "sum(finite * rows) / sum(rows) FILTER (WHERE finite IS NOT NULL) AS mean_value"
        ),
    )


def histogram(
    df: DataFrame,
    value: Column,
    num_bins: int,
    unit: int = 1,
    grain: int = 1,
    weight: str | None = None,
) -> DataFrame:
    """Count ``rows`` in equal-width bins from the minimum to the maximum ``value``, including empty bins.

    ``value`` is a bigint, so a value on a bin edge falls into the upper bin with no rounding error; the
    last bin includes its upper edge. Edges are reported in multiples of ``unit``. If all values are
    equal, the bins span one unit around them. ``weight`` is an optional frequency weight.

    One scan pre-aggregates rows into buckets of width ``grain``. A second is needed only if a bucket's
    values straddle a bin edge, which cannot happen when all values are multiples of ``grain``.
    """
    values = df.select(value.alias("amount"), F.expr(f"{weight or 1} AS rows")).dropna()
    bucket_aggs = (
        F.min("amount").alias("least"),
        F.max("amount").alias("greatest"),
        F.sum("rows").alias("rows"),
    )
    buckets = materialize_aggregate(
        values.groupBy(F.expr(f"amount div {grain} AS step")).agg(*bucket_aggs)
    )
    low, high = buckets.agg(F.min("least"), F.max("greatest")).first()
    if low is None:
        low, high, num_bins = 0, 1, 0
    # Scale by 2 so that half a unit is still an integer.
    start, span = (
        (2 * low, 2 * (high - low)) if high > low else (2 * low - unit, 2 * unit)
    )

    def bin_index(column: str) -> Column:
        return F.expr(
            f"least((cast({column} AS decimal(20)) * 2 - {start}) * {num_bins} div {span}, {num_bins - 1})"
        )

    if buckets.filter(bin_index("least") != bin_index("greatest")).isEmpty():
        bin_counts = buckets.groupBy(bin_index("least").alias("id")).agg(
            F.sum("rows").alias("rows")
        )
    else:
        bin_counts = materialize_aggregate(
            values.groupBy(bin_index("amount").alias("id")).agg(
                F.sum("rows").alias("rows")
            )
        )
    # Safe to broadcast: both sides have at most one row per bin.
    return (
        df.sparkSession.range(num_bins, numPartitions=1)
        .join(F.broadcast(bin_counts), "id", "left")
        .selectExpr(
            "int(id) AS bin",
            f"({start * num_bins}D + id * {span}D) / {2 * unit * num_bins} AS bin_start",
            f"({start * num_bins}D + (id + 1) * {span}D) / {2 * unit * num_bins} AS bin_end",
            "coalesce(rows, 0) AS rows",
        )
    )


def population_stability_index(
    baseline: DataFrame, current: DataFrame, period_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's population stability index (PSI) for every period of ``current`` against ``baseline``.

    Each distinct value is a bin, so discretize continuous columns first. ``period_col`` must not contain nulls.
    """
    combined = current.select(period_col, *columns).unionByName(
        baseline.select(*columns), allowMissingColumns=True
    )
    counts = materialize_aggregate(value_counts(combined, columns, [period_col]))
    observed = counts.filter(F.col(period_col).isNotNull())
    comparisons = observed.select(period_col, "column_name").distinct()
    expected = (
        counts.filter(F.col(period_col).isNull())
        .drop(period_col)
        .join(comparisons, "column_name")
    )
    bins = (
        expected.withColumnRenamed("rows", "a")
        .unionByName(observed.withColumnRenamed("rows", "b"), allowMissingColumns=True)
        .groupBy(period_col, "column_name", "value", "whole")
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) + {_SMOOTHING}D AS {name}")
                for name in "ab"
            )
        )
    )
    # Both distributions sum to 1, so the totals inside the logarithm cancel out and no window is needed.
    return bins.groupBy(period_col, "column_name").agg(
        F.count("*").alias("bins"),
        F.count_if(F.col("a") == _SMOOTHING).alias("new_bins"),
        F.expr(
            "greatest(sum(b * ln(b / a)) / sum(b) - sum(a * ln(b / a)) / sum(a), 0D) AS psi"
        ),
    )
