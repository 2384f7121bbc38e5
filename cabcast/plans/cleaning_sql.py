"""DuckDB reference queries for the ``cleaning`` jobs."""

from collections.abc import Iterable

from cabcast.plans.inputs_sql import (
    ALL_RAW_TRIPS,
    MONEY_COLUMNS,
    RAW_TRIPS,
    RULES,
    half_up,
    with_failed_rules,
    parse_timestamp,
    share,
)
from cabcast.trips.cleaning import SAMPLE_STEP, cleaning_steps

STEPS = ("01_raw_load", "02_derive_duration", *RULES, "12_feature_engineering")


def step_counts(
    failures_sql: str,
    steps: Iterable[str],
    months_sql: str = "SELECT '2024-01' AS file_month",
) -> str:
    """Build SQL for input and output row counts per month and step. ``failures_sql`` must return ``failed_step``."""
    return f"""
        SELECT file_month, step, count(f.file_month) AS raw_rows,
               count(f.file_month) FILTER (failed_step IS NULL OR failed_step >= step) AS rows_before,
               count(f.file_month) FILTER (failed_step IS NULL OR failed_step > step) AS rows_after
        FROM (SELECT file_month, unnest({list(steps)}) AS step FROM ({months_sql}))
        LEFT JOIN ({failures_sql}) AS f USING (file_month)
        GROUP BY ALL"""


def first_failures(raw_trips_sql: str) -> str:
    return (
        f"SELECT *, failed[1] AS failed_step FROM ({with_failed_rules(raw_trips_sql)})"
    )


AUDIT_NUMBERS = f"""
    rows_before, rows_after, rows_before - rows_after AS rows_removed,
    {half_up(share("100 * (rows_before - rows_after)", "rows_before", "0"))} AS step_removed_pct,
    {half_up(share("100 * rows_after", "raw_rows", "0"))} AS retained_pct_of_raw"""

# Descriptions are free text, so they are the only values reused from the step definitions.
_DESCRIPTIONS = " ".join(
    f"WHEN '{step.name}' THEN $${step.description}$$"
    for step in (*cleaning_steps(), SAMPLE_STEP)
)
STEP_DESCRIPTION = f"CASE step {_DESCRIPTIONS} END AS description"

CLEANING_STEP_COUNTS = step_counts(first_failures(RAW_TRIPS), STEPS)
CLEANING_AUDIT = (
    f"SELECT step, {STEP_DESCRIPTION}, {AUDIT_NUMBERS} FROM ({CLEANING_STEP_COUNTS})"
)

NARROW_IDS = ", ".join(
    f"try_cast({name} AS INT) AS {name}"
    for name in ("vendorid", "pulocationid", "dolocationid")
)
REJECTED_TRIPS = f"""
    SELECT * EXCLUDE (file_month, failed) REPLACE ({NARROW_IDS}), len(failed)::INT AS rules_failed
    FROM ({first_failures(RAW_TRIPS)}) WHERE len(failed) > 0"""

_NUMERIC_COLUMNS = (
    *(
        "vendorid",
        "passenger_count",
        "trip_distance",
        "ratecodeid",
        "pulocationid",
        "dolocationid",
        "payment_type",
    ),
    *MONEY_COLUMNS,
)
RAW_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT file_month, '{name}' AS column_name, count(*) AS total_rows, count(*) - count(x) AS null_rows,
           count(x) - count(finite) AS nonfinite_rows, count(*) FILTER (finite = 0) AS zero_rows,
           count(*) FILTER (finite < 0) AS negative_rows, count(DISTINCT finite) AS distinct_values,
           min(finite)::DOUBLE AS min_value, max(finite)::DOUBLE AS max_value, avg(finite) AS mean_value
    FROM (SELECT *, if(isfinite(x::DOUBLE), x, NULL) AS finite
          FROM (SELECT '2024-01' AS file_month, {name} AS x FROM trips
                UNION ALL SELECT file_month, {name} FROM later_trips))
    GROUP BY file_month""" for name in _NUMERIC_COLUMNS)

RULE_FAILURE_OVERLAP = f"""
    WITH steps AS (SELECT unnest({list(RULES)}) AS step)
    SELECT a.step AS step_a, b.step AS step_b, count(failed) AS failing_both,
           count(failed) FILTER (len(failed) = if(a.step = b.step, 1, 2)) AS failing_only
    FROM steps AS a JOIN steps AS b ON a.step <= b.step
    LEFT JOIN ({with_failed_rules(RAW_TRIPS)}) ON list_contains(failed, a.step) AND list_contains(failed, b.step)
    GROUP BY ALL"""

VENDOR_DAILY_QUALITY = f"""
    SELECT pickup_date, vendorid, count(*) AS raw_rows, count(failed_step) AS rejected_rows,
           count(failed_step) / count(*) AS rejected_share,
           first(failed_step ORDER BY charged DESC, failed_step) AS top_step, max(charged) AS top_step_rows
    FROM (SELECT tpep_pickup_datetime::DATE AS pickup_date, vendorid, failed_step,
                 count(failed_step) OVER (PARTITION BY pickup_date, vendorid, failed_step) AS charged
          FROM ({first_failures(RAW_TRIPS)}))
    GROUP BY ALL"""

RATECODE_PROFILE = f"""
    SELECT ratecodeid, len(failed) = 0 AS is_standard, count(*) AS trips,
           avg((trip_duration_min >= 30)::INT) AS long_trip_rate,
           median(trip_distance) AS median_distance_miles, median(trip_duration_min) AS median_duration_min
    FROM ({with_failed_rules(RAW_TRIPS)}) WHERE len(failed) = 0 OR failed = ['09_filter_standard_ratecode']
    GROUP BY ALL"""

_REQUEST_RULES = {
    "01_raw_load": "true",
    "02_readable_time": f"{parse_timestamp('pickup_datetime')} IS NOT NULL",
    "03_distance": "trip_distance BETWEEN 0.1::DOUBLE AND 60",
    "04_passengers": "passenger_count BETWEEN 1 AND 6",
    "05_ratecode": "ratecode_id BETWEEN 1 AND 6",
    "06_pickup_zone": "pu_location_id BETWEEN 1 AND 265",
    "07_dropoff_zone": "do_location_id BETWEEN 1 AND 265",
}
_REQUEST_FAILURE_CASES = " ".join(
    f"WHEN ({condition}) IS NOT TRUE THEN '{name}'"
    for name, condition in _REQUEST_RULES.items()
)
_REQUEST_FAILURES = f"SELECT 'all' AS file_month, CASE {_REQUEST_FAILURE_CASES} END AS failed_step FROM trip_requests"
REQUEST_RULE_AUDIT = f"""
    SELECT step, {AUDIT_NUMBERS}
    FROM ({step_counts(_REQUEST_FAILURES, _REQUEST_RULES, "SELECT 'all' AS file_month")})"""

DUPLICATES_AND_REFUNDS = f"""
    WITH records AS MATERIALIZED (
        SELECT file_month, fare_amount, total_amount, failed, (trip_duration_min >= 30)::INT AS long_trip,
               (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
                pulocationid, dolocationid)::TEXT AS ride
        FROM ({with_failed_rules(ALL_RAW_TRIPS)})),
    charges AS (
        SELECT *, row_number() OVER (PARTITION BY file_month, ride, fare_amount, total_amount) > 1 AS is_repeat,
               EXISTS (FROM records AS other
                       WHERE other.file_month = own.file_month AND other.ride = own.ride
                         AND other.fare_amount = -own.fare_amount
                         AND other.total_amount = -own.total_amount) AS refunded
        FROM records AS own WHERE len(failed) = 0)
    SELECT file_month, count(*) AS clean_rows, count(*) FILTER (is_repeat) AS repeated_rows,
           count(*) FILTER (refunded AND NOT is_repeat) AS refunded_trips, avg(long_trip) AS long_trip_rate,
           avg(long_trip) FILTER (NOT refunded AND NOT is_repeat) AS net_long_trip_rate
    FROM charges GROUP BY ALL"""
