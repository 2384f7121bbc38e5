"""Numeric helpers for consistent rounding and null handling across reports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# After a few operations on a double, digits beyond this many decimal places are floating-point error.
_SAFE_DECIMALS = 12


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 where the ratio is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_half_up(value: Column | str, decimals: int) -> Column:
    """Round half up, ignoring float error: the mean of 2.57 and 2.58 gives 2.58, though its double is below 2.575."""
    return F.round(F.round(value, _SAFE_DECIMALS), decimals)


def quantize_probability(probability: Column, decimals: int) -> Column:
    """Quantize a probability to an integer in units of ``10 ** -decimals``.

    Prefer this for per-row rounding, since ``round`` allocates a BigDecimal for every value.
    """
    return F.floor(probability * 10**decimals + 0.5)


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-margin))


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null in the named double column."""
    return F.expr(f"nanvl(`{col_name}`, NULL)")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def truncate(value: Column) -> Column:
    """Truncate a double toward zero without an integer cast, which could overflow."""
    return value - value % 1


def format_percent(basis_points: Column) -> Column:
    """Format non-negative integer basis points as a percentage, e.g. ``7.50%``."""
    integer_part = F.floor(basis_points / 100).cast("string")
    fractional_part = F.lpad((basis_points % 100).cast("string"), 2, "0")
    return F.concat(integer_part, F.lit("."), fractional_part, F.lit("%"))


def double_literal(value: float | None) -> str:
    """Return an exact SQL literal for a double, mapping None and NaN to null."""
    return (
        "double(NULL)"
        if value is None or math.isnan(value)
        else f"double('{float(value)!r}')"
    )
