from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cabcast.functions import numbers, times
from tests.awkward import VALID_TIMESTAMPS, INVALID_TIMESTAMPS
from tests.comparing import table, values
from tests.records import INF, NAN, at


@pytest.fixture(params=["UTC", "America/Chicago", "Asia/Kathmandu", "Pacific/Apia"])
def zoned(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", request.param)
    return session


def test_parse_time_accepts_only_supported_format(zoned):
    expected = {
        text: at(time) for text, time in VALID_TIMESTAMPS.items()
    } | dict.fromkeys([*INVALID_TIMESTAMPS, None])
    df = table(zoned, "text string", zip(expected))
    assert dict(values(df, "text", times.parse_time("text"))) == expected


@pytest.mark.parametrize("compiled", [False, True])
def test_timestamp_arithmetic_ignores_session_time_zone(zoned, compiled):
    intervals = [
        (at("2024-03-10 01:50"), at("2024-03-10 03:10")),
        (at("2024-03-10 02:30"), at("2024-03-10 02:00:00.000001")),
        (at("2024-11-03 00:45"), at("2024-11-04 01:30")),
        (at("1969-12-31 23:59:59.999999"), at("1970-01-01 00:00")),
        (at("0001-01-01 00:00:01"), at("9999-12-31 23:00")),
    ]
    slot_size = timedelta(minutes=15)
    df = table(zoned, "a timestamp_ntz, b timestamp_ntz", intervals)
    df = (df.repartition(1) if compiled else df).withColumns(
        {
            "slot": times.slot_number("a", slot_size),
            "next": times.next_slot_number("a", slot_size),
        }
    )
    time_columns = (
        times.micros_between("a", "b"),
        times.hour_start("a"),
        times.format_month("a"),
    )
    slot_columns = (
        times.slot_start("slot", slot_size),
        times.slot_start("next", slot_size),
    )
    for a, b, micros, hour, month, slot, next_slot in values(
        df, "a", "b", *time_columns, *slot_columns
    ):
        assert timedelta(microseconds=micros) == b - a
        assert (hour, month) == (
            a.replace(minute=0, second=0, microsecond=0),
            a.isoformat()[:7],
        )
        assert slot == hour.replace(minute=a.minute // 15 * 15)
        assert next_slot == (slot if slot == a else slot + slot_size)


def test_round_half_up_tolerates_floating_point_error(spark):
    df = table(
        spark, "x double", zip([(2.57 + 2.58) / 2, 2.675, 0.125, 1.0049999, None])
    )
    assert values(df, numbers.round_half_up("x", 2)) == [2.58, 2.68, 0.13, 1.0, None]


def test_truncation_preserves_large_values_and_nulls_nonfinite_values(spark):
    df = table(spark, "x double", zip([2.9, -2.9, 1e20, NAN, INF, -INF]))
    assert values(df, numbers.truncate(numbers.finite_or_null(F.col("x")))) == [
        2,
        -2,
        1e20,
        None,
        None,
        None,
    ]


def test_percentages_have_two_decimals(spark):
    df = table(spark, "p double", zip([0.0, 0.00004, 0.00006, 0.075, 0.99996]))
    percent = numbers.format_percent(numbers.quantize_probability(F.col("p"), 4))
    assert values(df, percent) == ["0.00%", "0.00%", "0.01%", "7.50%", "100.00%"]


def test_double_literals_are_exact(spark):
    doubles = [0.1 + 0.2, -1e-300, INF, 5, None]
    row = (
        spark.range(1).selectExpr(*map(numbers.double_literal, [*doubles, NAN])).first()
    )
    assert list(row) == [*doubles, None]
