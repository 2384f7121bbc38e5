"""DuckDB SQL for the expected output of the ``trips`` jobs after all input is processed."""

from cabcast.plans.cleaning_sql import AUDIT_NUMBERS, STEPS, first_failures, step_counts
from cabcast.plans.evaluation_sql import CONFUSION_COUNTS
from cabcast.plans.inputs_sql import (
    CLEAN_TRIPS,
    ID_FEATURES,
    RAW_LATER_TRIPS,
    SCORED_LATER_TRIPS,
    share,
    with_borough,
)

MONTHLY_CLEANING_AUDIT = f"""
    SELECT file_month, step, {AUDIT_NUMBERS}
    FROM ({step_counts(first_failures(RAW_LATER_TRIPS), STEPS, "SELECT DISTINCT file_month FROM later_trips")})"""

SLIDING_LONG_TRIP_RATE = f"""
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, borough, count(*) AS trips,
           sum(long_trip)::BIGINT AS long_trips, avg(long_trip) AS long_trip_rate
    FROM range(TIMESTAMP '2023-12-31', TIMESTAMP '2024-02-02', INTERVAL 15 MINUTE) AS quarters (window_start)
    JOIN ({with_borough(CLEAN_TRIPS)})
        ON window_start <= tpep_pickup_datetime AND tpep_pickup_datetime < window_start + INTERVAL 1 HOUR
    GROUP BY ALL"""

_HAS_UNSEEN_ID = " OR ".join(
    f"""{name} IS NOT NULL AND {name} NOT IN (
        SELECT category FROM model_terms
        WHERE model_name = 'current' AND feature = '{name}' AND category IS NOT NULL)"""
    for name in ID_FEATURES
)
DAILY_MODEL_HEALTH = f"""
    SELECT tpep_pickup_datetime::DATE AS pickup_date, {CONFUSION_COUNTS}, {share("tp", "tp + fn")} AS recall,
           avg(score) AS mean_score, count(*) FILTER (unseen) AS unseen_trips
    FROM (SELECT *, {_HAS_UNSEEN_ID} AS unseen FROM ({SCORED_LATER_TRIPS})) GROUP BY pickup_date"""
