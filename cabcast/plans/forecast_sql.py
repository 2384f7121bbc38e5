"""DuckDB reference query for the forecast columns that do not depend on the forecasting method."""

from cabcast.plans.inputs_sql import ALL_CLEAN_TRIPS

WEEKLY_BASELINE = f"""
    WITH counts AS MATERIALIZED (
        SELECT pulocationid::INT AS pulocationid, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
               sum(long_trip)::BIGINT AS n
        FROM ({ALL_CLEAN_TRIPS}) GROUP BY ALL),
    weeks AS (
        SELECT monday + to_days(7 * age::INT) AS week_start
        FROM (SELECT DISTINCT date_trunc('week', hour_start)::TIMESTAMP AS monday FROM counts),
             range(1, 5) AS ages (age)
        GROUP BY 1 HAVING count(*) = 4 AND week_start <= (SELECT max(hour_start)::DATE + 1 FROM counts)),
    cells AS (
        SELECT pulocationid, week_start + to_hours(hour) AS hour_start
        FROM (SELECT pulocationid, min(hour_start) AS since FROM counts GROUP BY 1) JOIN weeks ON since < week_start,
             range(168) AS hours (hour)),
    means AS (
        SELECT pulocationid, hour_start + to_days(7 * age::INT) AS hour_start, sum(n) / 4 AS mean
        FROM counts, range(1, 5) AS ages (age) GROUP BY 1, 2)
    SELECT pulocationid, hour_start,
           if(hour_start::DATE > (SELECT max(hour_start)::DATE FROM counts), NULL, coalesce(n, 0)) AS long_trips,
           coalesce(mean, 0) AS baseline
    FROM cells LEFT JOIN counts USING (pulocationid, hour_start) LEFT JOIN means USING (pulocationid, hour_start)"""
