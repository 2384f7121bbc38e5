"""DuckDB SQL equivalents of the ``monitoring`` reports."""

from cabcast.plans.evaluation_sql import (
    CONFUSION_COUNTS,
    HEADLINE_METRICS,
    ROC_AUC,
    with_midranks,
)
from cabcast.plans.inputs_sql import (
    CLEAN_LATER_TRIPS,
    CLEAN_TRIPS,
    CURRENT_REPORTS,
    CURRENT_REQUESTS,
    ID_FEATURES,
    NUMERIC_FEATURES,
    READABLE_REQUESTS,
    SCORED_LATER_TRIPS,
    scored,
    share,
    with_borough,
    with_terms,
    with_weather,
)

_SCORED_BY_ALL = scored(
    with_terms("SELECT * FROM numbered", "SELECT DISTINCT model_name FROM model_terms")
)
MONTHLY_VALIDATION = f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS trip FROM ({CLEAN_LATER_TRIPS})),
    in_use AS (SELECT trip, prediction AS usual FROM ({scored(with_terms("SELECT * FROM numbered"))}))
    SELECT model_name, file_month, tp + fp + fn + tn AS trips, tp + fn AS long_trips, {HEADLINE_METRICS}, gained, lost
    FROM (SELECT model_name, file_month, {CONFUSION_COUNTS}, {ROC_AUC} AS area,
                 count(*) FILTER (prediction = long_trip AND usual != long_trip) AS gained,
                 count(*) FILTER (prediction != long_trip AND usual = long_trip) AS lost
          FROM ({with_midranks(_SCORED_BY_ALL, "model_name, file_month")}) JOIN in_use USING (trip)
          GROUP BY model_name, file_month)"""

CHALLENGER_REVIEW = f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS trip FROM ({CLEAN_LATER_TRIPS})),
    in_use AS (SELECT trip, prediction AS usual FROM ({scored(with_terms("SELECT * FROM numbered"))})),
    paired AS (
        SELECT model_name, long_trip, tpep_pickup_datetime::DATE AS day, (usual = long_trip)::INT AS was_right,
               (prediction = long_trip)::INT - was_right AS gain
        FROM ({_SCORED_BY_ALL}) JOIN in_use USING (trip) WHERE model_name != 'current'),
    lines AS (
        SELECT model_name, long_trip, count(*) AS trips, count(DISTINCT day) AS days,
               avg(was_right) AS current_right_share, avg(gain) AS difference
        FROM paired GROUP BY ALL),
    errors AS (
        SELECT * EXCLUDE (day, residual), sqrt(sum(residual ** 2 * days / nullif(days - 1, 0))) AS standard_error
        FROM (SELECT lines.*, day, sum((gain - difference) / trips) AS residual
              FROM lines JOIN paired USING (model_name, long_trip) GROUP BY ALL)
        GROUP BY ALL)
    SELECT *, CASE WHEN difference > 2 * standard_error THEN 'better'
                   WHEN difference < -2 * standard_error THEN 'worse' ELSE 'unclear' END AS verdict
    FROM errors"""

ZONE_ERRORS = f"""
    SELECT zone AS pulocationid, zone_name, borough, tp, fp, fn, tn, {share("tp", "tp + fn")} AS recall,
           {share("fp", "fp + tn")} AS false_positive_rate, roc_auc
    FROM (SELECT pulocationid::INT AS zone, {CONFUSION_COUNTS}, {ROC_AUC} AS roc_auc
          FROM ({with_midranks(SCORED_LATER_TRIPS, "pulocationid")}) GROUP BY zone)
    LEFT JOIN zones ON location_id = zone"""

BOROUGH_PERIOD_ERRORS = f"""
    WITH totals AS (
        SELECT borough, period, {CONFUSION_COUNTS}, {share("fn", "tp + fn")} AS miss_rate
        FROM (SELECT *, CASE WHEN pickup_hour <= 5 THEN 'night' WHEN pickup_hour <= 11 THEN 'morning'
                             WHEN pickup_hour <= 17 THEN 'afternoon' ELSE 'evening' END AS period
              FROM ({with_borough(SCORED_LATER_TRIPS)}))
        GROUP BY CUBE (borough, period))
    SELECT borough, period, tp + fp + fn + tn AS trips, tp + fn AS long_trips, miss_rate,
           {share("fp", "fp + tn")} AS false_alarm_rate,
           {share("miss_rate", "(SELECT miss_rate FROM totals WHERE borough IS NULL AND period IS NULL)")} AS miss_ratio
    FROM totals"""

RAIN_ERRORS = f"""
    SELECT CASE WHEN precipitation_mm > 0 THEN 'wet' WHEN precipitation_mm <= 0 THEN 'dry'
                ELSE 'unknown' END AS weather,
           pickup_hour, count(*) AS trips, avg(long_trip) AS long_trip_rate, avg(score) AS mean_score,
           count(*) FILTER (long_trip > prediction) AS missed_trips
    FROM ({with_weather(SCORED_LATER_TRIPS)}) GROUP BY ALL"""

SPEED_BAND_ERRORS = f"""
    SELECT *, {share("missed_trips + false_alarms", "sum(missed_trips + false_alarms) OVER ()")} AS share_of_errors
    FROM (SELECT list_max(list_filter([0, 1, 3, 6, 12, 25, 50, 80], lambda start: start <= mph)) AS mph_from,
                 count(*) AS trips, sum(long_trip)::BIGINT AS long_trips,
                 count(*) FILTER (long_trip > prediction) AS missed_trips,
                 count(*) FILTER (long_trip < prediction) AS false_alarms
          FROM (SELECT *, trip_distance * 60 / trip_duration_min AS mph FROM ({SCORED_LATER_TRIPS})) GROUP BY ALL)"""

REQUEST_OUTCOME_QUALITY = f"""
    SELECT pickup_at::DATE AS pickup_date, count(*) AS requests, count(*) - count(reported_at) AS unreported,
           count(reported_at) - count(long_trip) AS unusable, {CONFUSION_COUNTS}
    FROM (SELECT *, if(trip_duration_min BETWEEN 1 AND 180, (trip_duration_min >= 30)::INT, NULL) AS long_trip
          FROM ({CURRENT_REQUESTS}) LEFT JOIN ({CURRENT_REPORTS}) USING (request_id))
    GROUP BY ALL"""

_IDS = " UNION ALL ".join(
    f"SELECT file_month, '{name}' AS feature, {name} AS id FROM clean"
    for name in ID_FEATURES
)
UNSEEN_CATEGORIES = f"""
    WITH clean AS MATERIALIZED ({CLEAN_LATER_TRIPS}),
    ids AS ({_IDS})
    SELECT file_month, feature, count(*) - count(id) AS missing_rows, count(*) FILTER (NOT pooled) AS own_level_rows,
           count(*) FILTER (pooled) AS pooled_rows, count(unseen) AS unseen_rows, count(DISTINCT unseen) AS unseen_ids,
           first(unseen ORDER BY uses DESC, unseen) FILTER (unseen IS NOT NULL) AS top_unseen_id
    FROM (SELECT ids.*, pooled, if(pooled IS NULL, id, NULL) AS unseen,
                 count(*) OVER (PARTITION BY file_month, ids.feature, id) AS uses
          FROM ids LEFT JOIN model_terms AS m ON model_name = 'current' AND m.feature = ids.feature AND category = id)
    GROUP BY ALL"""


def _drift(comparison_sql: str, period_col: str, columns: tuple[str, ...]) -> str:
    distance_bin = "floor(trip_distance) + 0"
    bins_sql = " UNION ALL ".join(
        f"SELECT {period_col}, '{name}' AS feature, {name}::TEXT AS bin, is_new FROM compared"
        for name in columns
    )
    return f"""
        WITH later AS MATERIALIZED ({comparison_sql}),
        compared AS MATERIALIZED (
            SELECT * REPLACE ({distance_bin} AS trip_distance, if(passenger_count = 0, 0, passenger_count) AS passenger_count)
            FROM (SELECT *, true AS is_new FROM later
                  UNION ALL BY NAME
                  SELECT *, unnest((SELECT list(DISTINCT {period_col}) FROM later)) AS {period_col}, false AS is_new
                  FROM ({CLEAN_TRIPS}))),
        counts AS (
            SELECT {period_col}, feature, count(*) FILTER (NOT is_new) + 0.5 AS old, count(*) FILTER (is_new) + 0.5 AS new
            FROM ({bins_sql}) GROUP BY {period_col}, feature, bin)
        SELECT {period_col}, feature, count(*) AS bins, count(*) FILTER (old < 1) AS new_bins,
               sum((b - a) * ln(b / a)) AS psi
        FROM (SELECT *, old / sum(old) OVER pair AS a, new / sum(new) OVER pair AS b
              FROM counts WINDOW pair AS (PARTITION BY {period_col}, feature))
        GROUP BY ALL"""


FEATURE_DRIFT = _drift(
    CLEAN_LATER_TRIPS, "file_month", (*NUMERIC_FEATURES, *ID_FEATURES, "long_trip")
)

_REQUESTS_BY_MONTH = (
    f"SELECT *, strftime(sent_at, '%Y-%m') AS sent_month FROM ({READABLE_REQUESTS})"
)
REQUEST_DRIFT = _drift(
    _REQUESTS_BY_MONTH, "sent_month", (*NUMERIC_FEATURES, *ID_FEATURES)
)
