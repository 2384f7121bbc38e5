"""DuckDB SQL for the expected output of the ``requests`` jobs after all input is processed."""

from cabcast.plans.inputs_sql import CURRENT_REPORTS, CURRENT_REQUESTS, SCORED_REQUESTS
from cabcast.plans.scoring_sql import PREDICTION_LIST

PREDICTION_LOG = f"SELECT message_id, request_id, sent_at, {PREDICTION_LIST} FROM ({SCORED_REQUESTS})"

DISPATCH_BOARD = f"""
    SELECT pu_location_id, date_trunc('hour', pickup_at) AS hour_start, count(*) AS requests,
           sum(prediction)::BIGINT AS predicted_long, avg(score) AS mean_probability
    FROM ({CURRENT_REQUESTS}) GROUP BY ALL"""

REQUEST_VERDICTS = f"""
    SELECT request_id, message_id, prediction AS predicted_long_trip_class, trip_duration_min,
           CASE WHEN message_id IS NULL THEN 'unrequested'
                WHEN reported_at IS NULL THEN 'unreported'
                WHEN trip_duration_min IS NULL OR trip_duration_min < 1 OR trip_duration_min > 180 THEN 'unusable'
                WHEN (prediction = 1) = (trip_duration_min >= 30) THEN 'right' ELSE 'wrong' END AS verdict
    FROM ({CURRENT_REQUESTS}) FULL JOIN ({CURRENT_REPORTS}) USING (request_id)"""
