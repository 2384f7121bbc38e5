"""DuckDB reference query for the model-independent output columns of ``durations``."""

from cabcast.plans.inputs_sql import CLEAN_TRIPS, CURRENT_REPORTS, READABLE_REQUESTS

BASELINE_AND_ACTUAL_MINUTES = f"""
    WITH clean AS MATERIALIZED ({CLEAN_TRIPS}),
    by_miles AS (SELECT floor(trip_distance) AS miles, median(trip_duration_min) AS middle FROM clean GROUP BY ALL)
    SELECT message_id, request_id, coalesce(middle, (SELECT median(trip_duration_min) FROM clean)) AS baseline_min,
           if(trip_duration_min BETWEEN 1 AND 180, trip_duration_min, NULL) AS actual_min
    FROM ({READABLE_REQUESTS}) LEFT JOIN by_miles ON floor(trip_distance) = miles
    LEFT JOIN ({CURRENT_REPORTS}) USING (request_id)"""
