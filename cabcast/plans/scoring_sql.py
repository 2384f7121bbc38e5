"""DuckDB SQL equivalents of the ``scoring`` queries for a given model."""

from cabcast.plans.inputs_sql import (
    CURRENT_REQUESTS,
    FEATURE_LIST,
    ID_FEATURES,
    NUMERIC_FEATURES,
    READABLE_REQUESTS,
    SCORED_LATER_TRIPS,
    SCORED_REQUESTS,
)

PREDICTION_LIST = """
    if(prediction = 1, 'Long trip: 30 minutes or more', 'Short trip: under 30 minutes') AS prediction_label,
    prediction AS predicted_long_trip_class, round(score, 4) AS long_trip_probability,
    printf('%.2f%%', score * 100) AS long_trip_probability_percent"""

REQUEST_FEATURES = (
    f"SELECT message_id, pickup_at, {FEATURE_LIST} FROM ({READABLE_REQUESTS})"
)

REQUEST_PREDICTIONS = (
    f"SELECT message_id, request_id, {PREDICTION_LIST} FROM ({SCORED_REQUESTS})"
)

TRIP_NUMBERS = f"""
    SELECT message_id, batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY message_id) AS trip_number
    FROM ({READABLE_REQUESTS})"""

_CONTRIBUTIONS = " UNION ALL ".join(
    f"SELECT message_id, '{name}' AS feature, {name}_term AS contribution, {name} IS NULL AS was_filled FROM scored"
    for name in NUMERIC_FEATURES + ID_FEATURES
)
LARGEST_CONTRIBUTIONS = f"""
    WITH scored AS MATERIALIZED ({SCORED_REQUESTS})
    SELECT message_id,
           row_number() OVER (PARTITION BY message_id ORDER BY abs(contribution) DESC, feature)::INT AS rank,
           feature, contribution,
           if(contribution >= 0, 'Higher long-trip risk', 'Lower long-trip risk') AS direction, was_filled
    FROM ({_CONTRIBUTIONS}) QUALIFY rank <= 3"""

CURRENT_PREDICTIONS = f"""
    SELECT request_id, message_id, sent_at, pickup_at, prediction AS predicted_long_trip_class,
           round(score, 4) AS long_trip_probability
    FROM ({CURRENT_REQUESTS})"""

LATER_TRIP_SCORES = f"""
    SELECT file_month, tpep_pickup_datetime, {FEATURE_LIST}, long_trip, margin, score, prediction
    FROM ({SCORED_LATER_TRIPS})"""

AMENDMENT_EFFECTS = f"""
    SELECT old.sent_at::DATE AS sent_date, count(*) AS requests,
           count(*) FILTER (new.message_id != old.message_id) AS sent_again,
           count(*) FILTER (old.prediction = 0 AND new.prediction = 1) AS turned_long,
           count(*) FILTER (old.prediction = 1 AND new.prediction = 0) AS turned_short,
           avg(abs(new.score - old.score)) AS mean_probability_change
    FROM (SELECT * FROM ({SCORED_REQUESTS})
          QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY sent_at, message_id) = 1) AS old
    JOIN ({CURRENT_REQUESTS}) AS new USING (request_id)
    GROUP BY ALL"""
