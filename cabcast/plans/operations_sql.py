"""DuckDB SQL equivalents of the ``operations`` reports."""

from cabcast.plans.inputs_sql import (
    ALL_CLEAN_TRIPS,
    CLEAN_TRIPS,
    with_borough,
    with_weather,
)

ROUTE_AS_NUMBERS = (
    "pulocationid::INT AS pulocationid, dolocationid::INT AS dolocationid"
)

ZONE_HOUR_RISK = f"""
    SELECT *, rank() OVER (PARTITION BY pickup_dayofweek, pickup_hour ORDER BY long_trips DESC)::INT AS zone_rank
    FROM (SELECT pulocationid::INT AS pulocationid, pickup_dayofweek, pickup_hour, count(*) AS trips,
                 sum(long_trip)::BIGINT AS long_trips, avg(long_trip) AS long_trip_rate
          FROM ({CLEAN_TRIPS}) GROUP BY ALL)"""

AIRPORT_TRIP_PROFILE = f"""
    WITH clean AS ({CLEAN_TRIPS})
    SELECT airport_zone, direction, pickup_hour, count(*) AS trips, avg(long_trip) AS long_trip_rate,
           median(trip_duration_min) AS median_duration_min, median(trip_distance) AS median_distance_miles
    FROM (SELECT *, pulocationid::INT AS airport_zone, 'from' AS direction FROM clean
          UNION ALL SELECT *, dolocationid::INT, 'to' FROM clean)
    WHERE airport_zone IN (1, 132, 138) GROUP BY ALL"""

ROUTE_DURATION_PROFILE = f"""
    SELECT {ROUTE_AS_NUMBERS}, count(*) AS trips, avg(long_trip) AS long_trip_rate,
           median(trip_distance) AS median_distance_miles, median(trip_duration_min) AS median_duration_min,
           quantile_cont(trip_duration_min, 0.9) AS p90_duration_min
    FROM ({CLEAN_TRIPS}) GROUP BY ALL"""

VEHICLES_IN_SERVICE = f"""
    SELECT instant, borough, count(*) AS trips_under_way, sum(long_trip)::BIGINT AS long_trips_under_way
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-02', INTERVAL 15 MINUTE) AS quarters (instant)
    JOIN ({with_borough(CLEAN_TRIPS)}) ON tpep_pickup_datetime <= instant AND instant < tpep_dropoff_datetime
    GROUP BY ALL"""

ZONE_FLOW_BALANCE = f"""
    WITH clean AS ({CLEAN_TRIPS}),
    leaving AS (
        SELECT pulocationid::INT AS location_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
               count(*) AS gone, sum(long_trip)::BIGINT AS long_gone
        FROM clean GROUP BY ALL),
    coming AS (
        SELECT dolocationid::INT AS location_id, date_trunc('hour', tpep_dropoff_datetime) AS hour_start,
               count(*) AS come
        FROM clean GROUP BY ALL)
    SELECT location_id, hour_start, coalesce(gone, 0) AS departures, coalesce(long_gone, 0) AS long_departures,
           coalesce(come, 0) AS arrivals,
           sum(arrivals - departures) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start)::BIGINT
               AS day_balance
    FROM leaving FULL JOIN coming USING (location_id, hour_start)"""

CONGESTION_INDEX = f"""
    SELECT borough, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trips,
           median(slowdown) AS congestion_index
    FROM (SELECT *, trip_duration_min / trip_distance AS pace,
                 pace / median(pace) OVER (PARTITION BY pulocationid, dolocationid) AS slowdown
          FROM ({with_borough(CLEAN_TRIPS)}))
    GROUP BY ALL"""

DAILY_LONG_TRIP_TREND = f"""
    SELECT borough, tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips, avg(long_trip) AS long_trip_rate,
           sum(count(*)) OVER seven_days::BIGINT AS week_trips,
           sum(sum(long_trip)) OVER seven_days / week_trips AS week_long_trip_rate
    FROM ({with_borough(ALL_CLEAN_TRIPS)}) GROUP BY borough, pickup_date
    WINDOW seven_days AS (PARTITION BY borough ORDER BY pickup_date RANGE INTERVAL 6 DAY PRECEDING)"""

TRIP_WEATHER = f"""
    SELECT tpep_pickup_datetime, {ROUTE_AS_NUMBERS}, long_trip, observed_at, temperature_c, precipitation_mm, wind_kmh
    FROM ({with_weather(ALL_CLEAN_TRIPS)})"""

_EVENT_JOIN_CONDITION = "location_id = zone AND starts_at <= tpep_pickup_datetime AND tpep_pickup_datetime < ends_at"
EVENT_LONG_TRIP_RATE = f"""
    WITH touches AS MATERIALIZED (
        SELECT tpep_pickup_datetime, long_trip, unnest(list_distinct([pulocationid, dolocationid]))::INT AS zone
        FROM ({ALL_CLEAN_TRIPS})),
    covered AS (
        SELECT permit_id, location_id, count(zone) AS n, avg(long_trip) AS rate
        FROM city_events LEFT JOIN touches ON {_EVENT_JOIN_CONDITION} GROUP BY ALL),
    quiet AS (
        SELECT zone, count(*) AS n, avg(long_trip) AS rate FROM touches ANTI JOIN city_events ON {_EVENT_JOIN_CONDITION} GROUP BY ALL)
    SELECT permit_id, covered.n AS trips, covered.rate AS long_trip_rate, coalesce(quiet.n, 0) AS quiet_trips,
           quiet.rate AS quiet_long_trip_rate
    FROM covered LEFT JOIN quiet ON zone = location_id"""
