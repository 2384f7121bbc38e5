"""DuckDB reference queries for the ``ingest`` results."""

from cabcast.plans.cleaning_sql import NARROW_IDS
from cabcast.plans.inputs_sql import (
    ALL_RAW_TRIPS,
    CLEAN_TRIPS,
    cleaned,
    with_failed_rules,
    minutes,
    raw,
    parse_timestamp,
)

RAW_TRIP_TABLE = f"SELECT * REPLACE ({NARROW_IDS}) FROM ({ALL_RAW_TRIPS})"

MONTHLY_CLEAN_COUNTS = f"""
    SELECT file_month, count(*) AS raw_rows, count(*) FILTER (len(failed) = 0) AS clean_rows,
           count(*) FILTER (len(failed) = 0 AND trip_duration_min >= 30) AS long_trips,
           min(tpep_pickup_datetime) FILTER (len(failed) = 0) AS first_pickup,
           max(tpep_pickup_datetime) FILTER (len(failed) = 0) AS last_pickup
    FROM ({with_failed_rules(ALL_RAW_TRIPS)}) GROUP BY file_month"""

_UPLOADS = f"""
    SELECT * REPLACE (pickup AS tpep_pickup_datetime, dropoff AS tpep_dropoff_datetime),
           CASE WHEN tpep_pickup_datetime IS NOT NULL AND pickup IS NULL THEN 'unreadable'
                WHEN tpep_dropoff_datetime IS NOT NULL AND dropoff IS NULL THEN 'unreadable'
                WHEN pickup IS NULL OR dropoff IS NULL THEN 'missing' ELSE 'ok' END AS status
    FROM (SELECT DISTINCT ON (upload_id) *, {parse_timestamp("tpep_pickup_datetime")} AS pickup,
                 {parse_timestamp("tpep_dropoff_datetime")} AS dropoff
          FROM trip_uploads)"""

PARSED_UPLOADS = f"""
    SELECT upload_id, tpep_pickup_datetime, tpep_dropoff_datetime,
           {minutes("pickup", "dropoff")} AS trip_duration_min, status
    FROM ({_UPLOADS})"""

_LATEST_VALID_UPLOADS = f"""
    SELECT * FROM ({_UPLOADS}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY vendorid, pickup, pulocationid, dolocationid
                               ORDER BY received_at DESC, upload_id DESC) = 1"""
_TRIP_JOIN_CONDITION = """
    w.vendorid::TEXT IS NOT DISTINCT FROM t.vendorid AND w.pickup = t.tpep_pickup_datetime
    AND w.pulocationid::TEXT = t.pulocationid AND w.dolocationid::TEXT = t.dolocationid"""

CORRECTED_TRIPS = f"""
    WITH winners AS ({_LATEST_VALID_UPLOADS})
    SELECT t.*, NULL::BIGINT AS upload_id FROM ({CLEAN_TRIPS}) AS t ANTI JOIN winners AS w ON {_TRIP_JOIN_CONDITION}
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_month) FROM ({cleaned(raw("winners", "'2024-01' AS file_month", "upload_id"))})"""

UPLOAD_EFFECTS = f"""
    WITH earlier AS MATERIALIZED ({CLEAN_TRIPS}), merged AS MATERIALIZED ({CORRECTED_TRIPS}),
    uploads AS (
        SELECT pickup::DATE AS pickup_date, EXISTS (FROM earlier AS t WHERE {_TRIP_JOIN_CONDITION}) AS was_stored,
               EXISTS (FROM merged WHERE merged.upload_id = w.upload_id) AS is_stored
        FROM ({_LATEST_VALID_UPLOADS}) AS w WHERE strftime(pickup, '%Y-%m') = '2024-01'),
    changes AS (
        SELECT tpep_pickup_datetime::DATE AS pickup_date, sum(sign) AS trips, sum(sign * long_trip) AS long_trips
        FROM (SELECT *, 1 AS sign FROM merged UNION ALL BY NAME SELECT *, -1 AS sign FROM earlier) GROUP BY ALL)
    SELECT pickup_date, count(*) FILTER (is_stored AND NOT was_stored) AS inserted,
           count(*) FILTER (is_stored AND was_stored) AS replaced,
           count(*) FILTER (was_stored AND NOT is_stored) AS removed,
           count(*) FILTER (NOT was_stored AND NOT is_stored) AS ignored,
           coalesce(trips, 0)::BIGINT AS trips_change, coalesce(long_trips, 0)::BIGINT AS long_trips_change
    FROM uploads LEFT JOIN changes USING (pickup_date) GROUP BY ALL"""
