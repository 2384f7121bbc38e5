"""Wall-clock arithmetic on ``timestamp_ntz`` columns, independent of the session time zone.

``timestampdiff``, ``date_trunc`` and ``date_format`` first convert to the session time zone, which
shifts timestamps that fall in a daylight saving gap. Subtracting timestamps is safe, but allocates
calendar objects for every row and would dominate the cost of cleaning. These functions operate on
the underlying epoch microseconds instead. They take column names.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

# YYYY-MM-DD, a space or T, HH:MM, then optional seconds with up to six decimals; surrounding spaces allowed.
_TIMESTAMP_PATTERN = (
    r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]"
    r"(?::[0-5][0-9](?:\.[0-9]{1,6})?)? *\z"
)


def parse_time(text_col: str) -> Column:
    """Parse a string column as ``timestamp_ntz``, returning null for unsupported formats and invalid dates."""
    return F.when(
        F.col(text_col).rlike(_TIMESTAMP_PATTERN),
        F.expr(f"try_cast({text_col} AS timestamp_ntz)"),
    )


def to_utc_ntz(ts_col: str) -> Column:
    """Convert a ``timestamp`` column to ``timestamp_ntz`` in UTC."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00' + INTERVAL '0.000001' SECOND * unix_micros({ts_col})"
    )


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the exact, signed number of microseconds from ``start_col`` to ``end_col``."""
    return F.expr(f"{_to_micros(end_col)} - {_to_micros(start_col)}")


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the signed, fractional number of minutes from ``start_col`` to ``end_col``."""
    return micros_between(start_col, end_col) / MICROS_PER_MINUTE


def hour_start(ts_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.expr(_from_micros(_floor_micros(_to_micros(ts_col), timedelta(hours=1))))


def hour_of(ts_col: str) -> Column:
    """Extract the hour of day, 0 to 23."""
    return F.expr(
        f"int({_position_in_cycle(ts_col, timedelta(days=1), timedelta(hours=1))})"
    )


def weekday_of(ts_col: str) -> Column:
    """Extract the day of week, Monday 0 to Sunday 6. The offset accounts for the Unix epoch being a Thursday."""
    return F.expr(
        f"int(({_position_in_cycle(ts_col, timedelta(weeks=1), timedelta(days=1))} + 3) % 7)"
    )


def format_month(ts_col: str) -> Column:
    """Format a timestamp or date as YYYY-MM."""
    return F.expr(f"left(string(date({ts_col})), 7)")


def slot_number(ts_col: str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned slot of length ``duration`` that contains the timestamp."""
    return F.expr(
        f"{_floor_micros(_to_micros(ts_col), duration)} div {_micros_literal(duration)}"
    )


def next_slot_number(ts_col: str, duration: timedelta) -> Column:
    """Return the index of the first slot that starts at or after the timestamp."""
    return F.expr(
        f"{_floor_micros(f'{_to_micros(ts_col)} - 1', duration)} div {_micros_literal(duration)} + 1"
    )


def slot_start(slot_col: str, duration: timedelta) -> Column:
    """Return the start timestamp for a slot index."""
    return F.expr(_from_micros(f"{slot_col} * {_micros_literal(duration)}"))


# Given a format, to_timestamp_ltz and to_timestamp_ntz reinterpret a timestamp without time zone conversion.
def _to_micros(ts_col: str) -> str:
    return f"unix_micros(to_timestamp_ltz({ts_col}, 'y'))"


def _from_micros(micros: str) -> str:
    return f"to_timestamp_ntz(timestamp_micros({micros}), 'y')"


def _position_in_cycle(ts_col: str, cycle: timedelta, unit: timedelta) -> str:
    return f"pmod({_to_micros(ts_col)}, {_micros_literal(cycle)}) div {_micros_literal(unit)}"


def _floor_micros(micros: str, duration: timedelta) -> str:
    return f"({micros} - pmod({micros}, {_micros_literal(duration)}))"


def _micros_literal(duration: timedelta) -> str:
    return f"{duration // timedelta(microseconds=1)}L"
