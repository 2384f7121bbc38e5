"""Week-ahead forecasts of long trips for shift planning."""

from collections.abc import Collection, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcast.functions.numbers import ratio_or_zero
from cabcast.functions.times import slot_number, slot_start
from cabcast.plans.inputs import Inputs
from cabcast.sources.literals import array_literal, literal_table
from cabcast.sources.tables import PICKUP
from cabcast.sources.workspace import materialize
from cabcast.trips.features import LABEL

BASELINE_WEEKS = 4
# Weekly exponential decay factors. The citywide total changes quickly, while zone and hour shares are more stable.
LEVEL_DECAY = 0.4
SHARE_DECAY = 0.8

_HOUR = timedelta(hours=1)
_WEEK_HOURS = 168
# Time slots are numbered from a Thursday, so this offset aligns weeks to Monday.
_HOURS_SINCE_MONDAY = 72


def long_trip_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-ahead long-trip forecasts per pickup zone and hour, with a four-week mean baseline and actuals.

    Counts per zone and hour are too sparse to forecast directly, so the forecast is top-down: the
    smoothed citywide weekly total times the zone share times the hour-of-week share, all computed from
    earlier weeks only. A week is forecast if the previous four all have trips and it starts no later than
    the day after the last pickup. ``long_trips`` is null after the last pickup date.
    """
    hour = slot_number(PICKUP, _HOUR) + _HOURS_SINCE_MONDAY
    keys = (
        "pulocationid",
        F.floor(hour / _WEEK_HOURS).alias("week"),
        F.pmod(hour, F.lit(_WEEK_HOURS)).alias("hour"),
    )
    counts_df = materialize(
        Inputs(spark, data_dir)
        .all_clean_trips()
        .groupBy(*keys)
        .agg(F.sum(LABEL).alias("long_trips"))
    )
    weekly_stats = (
        counts_df.groupBy("week").agg(F.sum("long_trips"), F.max("hour")).collect()
    )
    weekly_totals = {week: total for week, total, _ in weekly_stats}
    last_day = max(
        (7 * week + last_hour // 24 for week, _, last_hour in weekly_stats), default=0
    )
    forecast_weeks = _weeks_to_forecast(weekly_totals.keys(), last_day)

    level_rows = (
        {"week": week, "level": _smoothed_level(weekly_totals, week)}
        for week in forecast_weeks
    )
    levels_df = literal_table(spark, level_rows, "week bigint, level double")
    zone_shares_df = _smoothed_shares(counts_df, "pulocationid", forecast_weeks).join(
        F.broadcast(levels_df), "week"
    )
    zone_hours_df = zone_shares_df.selectExpr(
        "pulocationid",
        "week",
        "level * share AS zone_total",
        f"explode(sequence(0L, {_WEEK_HOURS - 1})) AS hour",
    )
    return (
        zone_hours_df.join(
            _smoothed_shares(counts_df, "hour", forecast_weeks),
            ["week", "hour"],
            "left",
        )
        .join(_with_baseline(counts_df), ["pulocationid", "week", "hour"], "left")
        .select(
            "pulocationid",
            slot_start(
                f"(week * {_WEEK_HOURS} + hour - {_HOURS_SINCE_MONDAY})", _HOUR
            ).alias("hour_start"),
            F.expr(
                f"if(7 * week + hour div 24 > {last_day}, NULL, coalesce(long_trips, 0)) AS long_trips"
            ),
            F.expr("coalesce(baseline, 0) AS baseline"),
            F.expr("zone_total * coalesce(share, 0) AS forecast"),
        )
    )


def _weeks_to_forecast(observed_weeks: Collection[int], last_day: int) -> list[int]:
    candidate_weeks = sorted(
        week + 1 for week in observed_weeks if 7 * (week + 1) <= last_day + 1
    )
    return [
        week
        for week in candidate_weeks
        if all(week - 1 - lag in observed_weeks for lag in range(BASELINE_WEEKS))
    ]


def _smoothed_level(weekly_totals: dict[int, int], week: int) -> float:
    weights = {
        prior_week: LEVEL_DECAY ** (week - prior_week)
        for prior_week in sorted(weekly_totals)
        if prior_week < week
    }
    return sum(
        weight * weekly_totals[prior_week] for prior_week, weight in weights.items()
    ) / sum(weights.values())


def _smoothed_shares(
    counts_df: DataFrame, key: str, forecast_weeks: Sequence[int]
) -> DataFrame:
    """Compute each forecast week's smoothed ``share`` of long trips for every ``key`` value with earlier trips."""
    weekly_df = counts_df.groupBy(key, F.col("week").alias("earlier")).agg(
        F.sum("long_trips").alias("long_trips")
    )
    later_weeks = F.filter(
        array_literal(forecast_weeks, "bigint"), lambda week: week > F.col("earlier")
    )
    # Decimal sums are order-independent, which keeps the forecast exactly reproducible.
    weighted_sum = F.expr(
        f"sum(cast(long_trips * pow({SHARE_DECAY}, week - earlier) AS decimal(28, 12))) AS recent"
    )
    smoothed_df = (
        weekly_df.withColumn("week", F.explode(later_weeks))
        .groupBy(key, "week")
        .agg(weighted_sum)
    )
    week_total = F.sum("recent").over(Window.partitionBy("week")).cast("double")
    return smoothed_df.select(
        key,
        "week",
        ratio_or_zero(F.col("recent").cast("double"), week_total).alias("share"),
    )


def _with_baseline(counts_df: DataFrame) -> DataFrame:
    """Add a trailing-mean baseline by exploding each count into its own week and the next ``BASELINE_WEEKS`` weeks."""
    exploded_df = counts_df.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WEEKS)))
    )
    return exploded_df.groupBy(
        "pulocationid", F.expr("week + age AS week"), "hour"
    ).agg(
        F.expr("sum(if(age = 0, long_trips, 0)) AS long_trips"),
        F.expr(f"sum(if(age > 0, long_trips, 0)) / {BASELINE_WEEKS} AS baseline"),
    )
