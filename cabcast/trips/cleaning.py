"""Data quality rules that filter out meter errors, and the transformations that build the clean table."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.functions.times import minutes_between
from cabcast.operators import rules
from cabcast.operators.rules import AuditStep
from cabcast.sources.tables import DROPOFF, PICKUP, replace_nans_with_null
from cabcast.trips.features import (
    DURATION,
    LABEL,
    ROUTE,
    cast_ids_to_string,
    is_long,
    with_pickup_features,
)

# Default month for a trip file that does not specify one.
FIRST_MONTH = "2024-01"

# Inclusive (min, max) bounds for a valid trip.
DURATION_LIMITS_MIN = (1, 180)
DISTANCE_LIMITS_MILES = (0.1, 60)
PASSENGER_LIMITS = (1, 6)
ZONE_ID_LIMITS = (1, 265)
# Standard rate codes.
RATE_CODES = (1, 2, 3, 4, 5, 6)

RAW_STEP = AuditStep("01_raw_load", "Read the trip columns of the monthly file.")
RATE_CODE_STEP = AuditStep(
    "09_filter_standard_ratecode",
    "Require a standard rate code.",
    f"ratecodeid IN {RATE_CODES}",
)
CLEAN_STEP = AuditStep(
    "12_feature_engineering",
    'Add time and airport features, the "long trip" label, and ids as text.',
)
SAMPLE_STEP = AuditStep("13_model_sample", "Draw the repeatable modeling sample.")


def range_rule(
    name: str, subject: str, column: str, bounds: tuple[float, float]
) -> AuditStep:
    """Build a rule that ``column`` is within ``bounds``, inclusive. NaN fails, as it exceeds any upper bound."""
    low, high = bounds
    return AuditStep(
        name,
        f"Require {subject} of {low}–{high}, ends included.",
        f"{column} BETWEEN {low} AND {high}",
    )


def cleaning_steps(month: str | None = FIRST_MONTH) -> tuple[AuditStep, ...]:
    """Return the twelve cleaning steps for ``month`` (YYYY-MM). If None, use each row's ``file_month``."""
    return (
        RAW_STEP,
        AuditStep(
            "02_derive_duration",
            "Measure the wall-clock minutes from pickup to dropoff.",
        ),
        AuditStep(
            "03_filter_pickup_month",
            f"Require a pickup in {month or 'the month of the file'}.",
            _pickup_in_month(month),
        ),
        range_rule(
            "04_filter_duration", "a duration in minutes", DURATION, DURATION_LIMITS_MIN
        ),
        range_rule(
            "05_filter_distance",
            "a distance in miles",
            "trip_distance",
            DISTANCE_LIMITS_MILES,
        ),
        range_rule(
            "06_filter_passengers",
            "a passenger count",
            "passenger_count",
            PASSENGER_LIMITS,
        ),
        AuditStep(
            "07_filter_positive_fare",
            "Require a fare above 0.",
            _is_positive("fare_amount"),
        ),
        AuditStep(
            "08_filter_positive_total",
            "Require a total above 0.",
            _is_positive("total_amount"),
        ),
        RATE_CODE_STEP,
        range_rule(
            "10_filter_pickup_zone", "a pickup zone", "pulocationid", ZONE_ID_LIMITS
        ),
        range_rule(
            "11_filter_dropoff_zone", "a dropoff zone", "dolocationid", ZONE_ID_LIMITS
        ),
        CLEAN_STEP,
    )


def with_duration(trips: DataFrame) -> DataFrame:
    """Add the trip duration in minutes, which the rules require but the source files do not include."""
    return trips.withColumn(DURATION, minutes_between(PICKUP, DROPOFF))


def with_features(trips: DataFrame) -> DataFrame:
    """Add the features and label, cast ids to int and replace NaN with null. Requires the duration column."""
    int_casts = {
        name: F.expr(f"try_cast({name} AS int)") for name in ("ratecodeid", *ROUTE)
    }
    features_df = with_pickup_features(replace_nans_with_null(trips), PICKUP)
    return features_df.withColumns({**int_casts, LABEL: is_long(F.col(DURATION))})


def clean(trips: DataFrame, steps: Sequence[AuditStep]) -> DataFrame:
    """Keep the trips that pass every rule, and add features and label. No shuffle; works on streams too."""
    return with_features(with_duration(trips).filter(rules.passes_all(steps)))


def write_clean(
    trips: DataFrame,
    steps: Sequence[AuditStep],
    write_fn: Callable[[DataFrame], object],
) -> DataFrame:
    """Write the clean table with string ids using ``write_fn``, and return its audit. Scans the trips only once."""
    counts = rules.write_valid_rows(
        with_duration(trips),
        steps,
        lambda valid_df: write_fn(cast_ids_to_string(with_features(valid_df))),
    )
    return rules.build_audit(counts, steps)


def rejected(trips: DataFrame, steps: Sequence[AuditStep]) -> DataFrame:
    """Return the trips that ``clean`` removes, with the first failed rule and the number of failed rules."""
    return replace_nans_with_null(rules.rejected(with_duration(trips), steps))


def count_remaining_trips(
    trips: DataFrame, steps: Sequence[AuditStep], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Count the trips remaining after each step, as input to ``rules.build_audit`` or ``build_run_audit``."""
    return rules.count_remaining_rows(with_duration(trips), steps, group_keys)


def build_run_audit(
    counts: DataFrame, steps: Sequence[AuditStep], sample_size: int
) -> DataFrame:
    """Build the audit for a training run: the cleaning steps, then the sampling step if it removes any rows."""
    clean_count = F.element_at("survivors", -1)
    sample_count = (
        F.least(clean_count, F.lit(sample_size)) if sample_size else clean_count
    )
    audit = rules.build_audit(
        counts.withColumn("survivors", F.array_append("survivors", sample_count)),
        [*steps, SAMPLE_STEP],
    )
    return audit.filter(
        (F.col("step") != SAMPLE_STEP.name) | (F.col("rows_removed") > 0)
    )


def _pickup_in_month(month: str | None) -> str:
    if month is None:
        # Parsing the month as a date is cheaper than formatting every pickup timestamp as a string.
        has_month_format = "octet_length(file_month) = 7 AND instr(file_month, '-') = 5"
        return f"{has_month_format} AND trunc(date({PICKUP}), 'MM') = try_cast(file_month || '-01' AS date)"
    month_start = f"TIMESTAMP_NTZ '{datetime.strptime(month, '%Y-%m').isoformat()}'"
    return f"{PICKUP} >= {month_start} AND {PICKUP} < {month_start} + INTERVAL 1 MONTH"


def _is_positive(column: str) -> str:
    return f"{column} > 0 AND NOT isnan({column})"
