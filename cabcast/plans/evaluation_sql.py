"""DuckDB reference queries for the ``evaluation`` results that require no model fitting."""

from cabcast.plans.inputs_sql import (
    CLEAN_LATER_TRIPS,
    CLEAN_TRIPS,
    SCORED_LATER_TRIPS,
    half_up,
    share,
    with_borough,
)

CONFUSION_COUNTS = """
    count(*) FILTER (long_trip = 1 AND prediction = 1) AS tp, count(*) FILTER (long_trip = 0 AND prediction = 1) AS fp,
    count(*) FILTER (long_trip = 1 AND prediction = 0) AS fn, count(*) FILTER (long_trip = 0 AND prediction = 0) AS tn
"""

# The normalized Mann-Whitney U statistic. Requires the midrank column added by ``with_midranks``.
ROC_AUC = "(sum(midrank) FILTER (long_trip = 1) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0)"

HEADLINE_METRICS = f"""
    {half_up(share("tp + tn", "tp + fp + fn + tn", "0"))} AS accuracy,
    {half_up(share("tp", "tp + fp", "0"))} AS "precision", {half_up(share("tp", "tp + fn", "0"))} AS recall,
    {half_up(share("2 * tp", "2 * tp + fp + fn", "0"))} AS f1, {half_up("area")} AS roc_auc"""


def with_midranks(scored_sql: str, group_key: str = "NULL") -> str:
    return f"""
        SELECT *, rank() OVER (PARTITION BY {group_key} ORDER BY round(score, 9))
                  + (count(*) OVER (PARTITION BY {group_key}, round(score, 9)) - 1) / 2 AS midrank
        FROM ({scored_sql})"""


_CONSTANT_BASELINE_SCORES = f"""
    SELECT long_trip, (SELECT coalesce(avg(long_trip), 0) FROM ({CLEAN_TRIPS})) AS score FROM ({SCORED_LATER_TRIPS})"""
MODEL_COMPARISON = " UNION ALL ".join(
    f"""
    SELECT '{model_name}' AS model, {HEADLINE_METRICS}
    FROM (SELECT {CONFUSION_COUNTS}, {ROC_AUC} AS area FROM ({with_midranks(scored_sql)}))"""
    for model_name, scored_sql in (
        (
            "Most frequent baseline",
            f"SELECT *, (score > 0.5)::INT AS prediction FROM ({_CONSTANT_BASELINE_SCORES})",
        ),
        ("Balanced logistic regression", SCORED_LATER_TRIPS),
    )
)

_SCORED_BY_ROUTE = f"""
    WITH earlier AS MATERIALIZED ({CLEAN_TRIPS}),
    routes AS (SELECT pulocationid, dolocationid, count(*) AS n, sum(long_trip) AS k FROM earlier GROUP BY ALL)
    SELECT 'Route history baseline' AS model, long_trip, (coalesce(k, 0) + usual) / (coalesce(n, 0) + 1) AS score,
           coalesce(k / n > usual, false)::INT AS prediction
    FROM (SELECT *, (SELECT {share("sum(long_trip)", "count(*)", "0")} FROM earlier) AS usual
          FROM ({CLEAN_LATER_TRIPS}))
    LEFT JOIN routes USING (pulocationid, dolocationid)
    UNION ALL SELECT 'Balanced logistic regression', long_trip, score, prediction FROM ({SCORED_LATER_TRIPS})"""
ROUTE_BASELINE_COMPARISON = f"""
    SELECT model, {HEADLINE_METRICS}
    FROM (SELECT model, {CONFUSION_COUNTS}, {ROC_AUC} AS area
          FROM ({with_midranks(_SCORED_BY_ROUTE, "model")}) GROUP BY model)"""

CONFUSION_MATRIX = f"""
    SELECT actual, predicted, if(actual = 1, '30+ min', 'Under 30 min') AS actual_label,
           if(predicted = 1, '30+ min', 'Under 30 min') AS predicted_label, count(score) AS trips
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells (actual, predicted)
    LEFT JOIN ({SCORED_LATER_TRIPS}) ON long_trip = actual AND prediction = predicted
    GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
    WITH counts AS (SELECT {CONFUSION_COUNTS} FROM ({SCORED_LATER_TRIPS})),
    classes AS (
        SELECT label, {share("hits", "predicted", "0")} AS p, {share("hits", "n", "0")} AS r,
               {share("2 * p * r", "p + r", "0")} AS f, n
        FROM (SELECT 'Under 30 min' AS label, tn AS hits, tn + fn AS predicted, tn + fp AS n FROM counts
              UNION ALL SELECT '30+ min', tp, tp + fp, tp + fn FROM counts))
    SELECT label, {half_up("p")} AS "precision", {half_up("r")} AS recall, {half_up("f")} AS f1, n::BIGINT AS support
    FROM (SELECT * FROM classes
          UNION ALL SELECT 'accuracy', NULL, NULL, {share("sum(r * n)", "sum(n)", "0")}, sum(n) FROM classes
          UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n) FROM classes
          UNION ALL SELECT 'weighted avg', {", ".join(share(f"sum({metric} * n)", "sum(n)", "0") for metric in "prf")},
                           sum(n) FROM classes)"""


def _flagged_by_threshold(scored_sql: str, group_key: str) -> str:
    return f"""
        SELECT {group_key} AS grp, round(score, 6) AS threshold,
               sum(sum(long_trip)) OVER falling::BIGINT AS tp, sum(sum(1 - long_trip)) OVER falling::BIGINT AS fp,
               sum(sum(long_trip)) OVER whole AS all_long, sum(sum(1 - long_trip)) OVER whole AS all_short
        FROM ({scored_sql}) GROUP BY grp, threshold
        WINDOW whole AS (PARTITION BY grp), falling AS (PARTITION BY grp ORDER BY threshold DESC)"""


THRESHOLD_CURVE = f"""
    SELECT threshold, tp, fp, {share("tp", "all_long", "0")} AS recall,
           {share("fp", "all_short", "0")} AS false_positive_rate, tp / (tp + fp) AS "precision"
    FROM ({_flagged_by_threshold(SCORED_LATER_TRIPS, "model_name")})"""

RECALL_THRESHOLDS = f"""
    SELECT grp AS borough, target_pct, threshold, tp + fp AS flagged_trips, tp / all_long AS recall,
           tp / (tp + fp) AS "precision"
    FROM ({_flagged_by_threshold(with_borough(SCORED_LATER_TRIPS), "borough")})
    JOIN (VALUES (80), (90), (95), (99)) AS targets (target_pct) ON all_long > 0 AND 100 * tp >= target_pct * all_long
    QUALIFY threshold = max(threshold) OVER (PARTITION BY grp, target_pct)"""

CHEAPEST_THRESHOLDS = f"""
    WITH scores AS MATERIALIZED ({SCORED_LATER_TRIPS}),
    flagged AS MATERIALIZED (SELECT threshold, tp, fp, all_long FROM ({_flagged_by_threshold("FROM scores", "model_name")})),
    choices AS (FROM flagged UNION ALL SELECT DISTINCT NULL, 0, 0, all_long FROM flagged)
    SELECT *, miss_cost * (SELECT count(*) FROM scores WHERE long_trip = 1 AND round(score, 6) <= 0.5)
              + (SELECT count(*) FROM scores WHERE long_trip = 0 AND round(score, 6) > 0.5) AS cost_at_half
    FROM (SELECT miss_cost, threshold, (all_long - tp)::BIGINT AS missed_trips, fp AS false_alarms,
                 miss_cost * missed_trips + fp AS cost
          FROM (SELECT *, unnest([1, 2, 5, 10, 20]) AS miss_cost FROM choices))
    QUALIFY row_number() OVER (PARTITION BY miss_cost ORDER BY cost, threshold DESC NULLS FIRST) = 1"""

CALIBRATION_TABLE = f"""
    SELECT band::INT AS band, count(score) AS trips, avg(score) AS mean_score, avg(long_trip) AS long_trip_rate,
           avg((score - long_trip) ** 2) AS brier
    FROM range(10) AS bands (band) LEFT JOIN ({SCORED_LATER_TRIPS}) ON band = least(floor(score * 10), 9)
    GROUP BY ALL"""

SCORE_COUNTS = f"""
    SELECT round(score, 6) AS score, count(*) AS trips, sum(long_trip)::BIGINT AS long_trips
    FROM ({SCORED_LATER_TRIPS}) GROUP BY 1"""
