"""Running totals and row numbers for groups of any size.

A window partitioned only by the group key sends a skewed group to a single task. Here the caller
splits the sort order into segments. Segment subtotals are accumulated into offsets per group, so
rows only need to be sorted within their own segment.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcast.operators.parallel import task_count


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    segment_by: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """For each column ``x`` in ``sum_cols``, add the group total ``x_total`` and inclusive running sum ``x_running``.

    ``order_by`` and ``segment_by`` are SQL expressions; ``segment_by`` must be non-decreasing in ``order_by``.
    Null keys are grouped like any other value.
    """
    segmented = df.selectExpr(
        "*", f"struct({', '.join([f'{segment_by} AS _segment', *keys])}) AS _cell"
    )
    group_window = Window.partitionBy(*(f"_cell.{key}" for key in keys)).orderBy(
        "_cell._segment"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = segmented.groupBy("_cell").agg(
        *(
            F.expr(f"sum(sum({name}))").over(preceding_window).alias(f"{name}_before")
            for name in sum_cols
        ),
        *(
            F.expr(f"sum(sum({name}))").over(full_window).alias(f"{name}_total")
            for name in sum_cols
        ),
    )
    running_window = f"PARTITION BY _cell ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    return segmented.join(offsets, "_cell").selectExpr(
        *df.columns,
        *(
            f"coalesce({name}_before, 0) + sum({name}) OVER ({running_window}) AS {name}_running"
            for name in sum_cols
        ),
        *(f"{name}_total" for name in sum_cols),
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by a numeric column without nulls or ties.

    Segments are quantile ranges of that column, so they are balanced regardless of its distribution.
    """
    num_segments = 4 * task_count(df.sparkSession)
    boundaries = df.approxQuantile(
        order_by,
        [i / num_segments for i in range(1, num_segments)],
        0.25 / num_segments,
    )
    # Bucketizer requires at least one inner split.
    splits = sorted({-math.inf, *(boundaries or [0.0]), math.inf})
    bucketed = (
        Bucketizer(splits=splits, inputCol=order_by, outputCol="_range")
        .transform(df)
        .selectExpr("*", "1 AS _row")
    )
    numbered = running_totals(bucketed, keys, order_by, "int(_range)", ["_row"])
    return numbered.selectExpr(*df.columns, f"_row_running AS {output_col}")
