"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in the memory of one task. Here rows
are pre-aggregated into narrow value ranges before the shuffle, and the counts identify the range
containing each quantile. If that range has one distinct value, as with whole seconds or cents, one
scan is enough. Otherwise only the rows in that range are rescanned and split into finer subranges.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.operators.lookup import broadcast_if_small
from cabcast.sources.workspace import materialize

# Number of initial ranges per unit on a log scale. Fine ranges resolve individual seconds up to
# four hours; coarse ranges reduce the shuffle when a second scan is needed anyway.
_FINE_RANGES = 16_384
_COARSE_RANGES = 64
# A range with at most this many rows is split by distinct value, a larger one into this many subranges.
MAX_PARTS = 200_000


class Quantile(NamedTuple):
    """The value of ``column`` at rank ``share * (n - 1)`` of its n sorted values, linearly interpolated."""

    column: str
    share: float = 0.5

    @property
    def place(self) -> str:
        return f"{self.share!r}D * (_total - 1)"


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    sums: Mapping[str, str] | None = None,
    weight: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Return one row per group with the named ``quantiles`` and, from the same scan, the ``sums`` of SQL expressions.

    Values must be finite or null; nulls are excluded from the quantiles. ``weight`` names an optional
    frequency weight column. ``continuous`` is a hint that values rarely repeat.
    """
    sums = sums or {}
    value_cols = list(dict.fromkeys(quantile.column for quantile in quantiles.values()))
    group_cols = [*keys, "_measure"]
    ranges_per_unit = _COARSE_RANGES if continuous else _FINE_RANGES
    values = rows.selectExpr(
        *keys,
        f"posexplode(array({', '.join(f'double({name})' for name in value_cols)})) AS (_measure, _value)",
        f"{weight or 1} AS _weight",
        *(f"{expr} AS {name}" for name, expr in sums.items()),
    ).selectExpr(
        "*",
        f"floor(signum(_value) * ln(1 + abs(_value)) * {ranges_per_unit}) AS _range",
    )
    ranks = sorted({quantile.place for quantile in quantiles.values()})
    contains_rank = " OR ".join(
        f"ceil({rank}) >= _before AND floor({rank}) < _before + _rows" for rank in ranks
    )

    ranges_by_pass = [
        materialize(
            _build_initial_ranges(values, group_cols, list(sums)).filter(
                f"_total = 0 OR {contains_rank}"
            )
        )
    ]
    while not (unresolved := ranges_by_pass[-1].filter("_low < _high")).isEmpty():
        ranges_by_pass.append(
            materialize(
                _split_ranges(values, unresolved, group_cols).filter(contains_rank)
            )
        )
    return (
        reduce(DataFrame.unionByName, ranges_by_pass)
        .filter("_low <=> _high")
        .groupBy(*keys)
        .agg(
            *(F.expr(f"coalesce(max({name}), 0) AS {name}") for name in sums),
            *(
                _interpolate(quantile, value_cols).alias(name)
                for name, quantile in quantiles.items()
            ),
        )
    )


def _build_initial_ranges(
    values: DataFrame, group_cols: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Compute each range's count (``_rows``), bounds (``_low``, ``_high``), offset (``_before``) and group totals."""
    window_prefix = f"PARTITION BY {', '.join(group_cols)} ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING"
    return (
        values.groupBy(*group_cols, "_range")
        .agg(*_range_aggregates(), *(F.expr(f"sum({name}) AS {name}") for name in sums))
        .selectExpr(
            *group_cols,
            *("_range", "_rows", "_low", "_high"),
            f"sum(_rows) OVER ({window_prefix} AND CURRENT ROW) - _rows AS _before",
            f"sum(_rows) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS _total",
            *(
                f"sum({name}) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS {name}"
                for name in sums
            ),
        )
    )


def _split_ranges(
    values: DataFrame, unresolved: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Split ranges with multiple distinct values into subranges with the same schema."""
    parents = broadcast_if_small(unresolved.selectExpr("struct(*) AS _parent"))
    same_range = " AND ".join(
        f"{name} <=> _parent.{name}" for name in (*group_cols, "_range")
    )
    matched = values.join(
        parents,
        F.expr(f"{same_range} AND _value BETWEEN _parent._low AND _parent._high"),
    )
    subrange_index = (
        f"floor((_value - _parent._low) / (_parent._high - _parent._low) * {MAX_PARTS})"
    )
    subranges = matched.groupBy(
        "_parent", F.expr(f"if(_parent._rows <= {MAX_PARTS}, _value, {subrange_index})")
    )
    overrides = {
        "_rows": "_rows",
        "_low": "_low",
        "_high": "_high",
        "_before": "_parent._before + sum(_rows) OVER (PARTITION BY _parent ORDER BY _low) - _rows",
    }
    return subranges.agg(*_range_aggregates()).selectExpr(
        *(
            f"{overrides.get(name, f'_parent.{name}')} AS {name}"
            for name in unresolved.columns
        )
    )


def _range_aggregates() -> list[Column]:
    count_expr = "sum(if(_value IS NULL, 0, _weight)) AS _rows"
    return [
        F.expr(count_expr),
        F.expr("min(_value) AS _low"),
        F.expr("max(_value) AS _high"),
    ]


def _interpolate(quantile: Quantile, value_cols: Sequence[str]) -> Column:
    col_index = value_cols.index(quantile.column)
    rank = quantile.place
    lower = f"min(_low) FILTER (WHERE _measure = {col_index} AND _before + _rows > floor({rank}))"
    upper = f"min(_low) FILTER (WHERE _measure = {col_index} AND _before + _rows > ceil({rank}))"
    fraction = f"max({rank} - floor({rank})) FILTER (WHERE _measure = {col_index})"
    return F.expr(f"{lower} + {fraction} * ({upper} - {lower})")
