"""DuckDB SQL equivalents of the ``profile`` reports that do not depend on which rows are sampled."""

from cabcast.plans.inputs_sql import CLEAN_TRIPS, half_up, share

DATASET_PROFILE = f"""
    SELECT (SELECT count(*) FROM trips) AS raw_rows, count(*) AS clean_rows,
           {half_up("avg(long_trip)")} AS long_trip_rate,
           {half_up("median(trip_duration_min)", 2)} AS median_duration_min,
           {half_up("median(trip_distance)", 2)} AS median_distance_miles
    FROM ({CLEAN_TRIPS})"""

TARGET_DISTRIBUTION = f"""
    SELECT *, {half_up(share('"rows"', 'sum("rows") OVER ()'))} AS share,
           {share('sum("rows") OVER ()', '2 * "rows"')} AS class_weight
    FROM (SELECT target_value, label, count(long_trip) AS "rows"
          FROM (VALUES (0, 'Under 30 minutes'), (1, '30+ minutes')) AS classes (target_value, label)
          LEFT JOIN ({CLEAN_TRIPS}) ON long_trip = target_value
          GROUP BY ALL)"""

HOURLY_LONG_TRIP_RATE = f"""
    SELECT pickup_hour, count(*) AS trips, avg(long_trip) AS long_trip_rate FROM ({CLEAN_TRIPS}) GROUP BY ALL"""

DURATION_HISTOGRAM = f"""
    WITH durations AS (
        SELECT epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS micros FROM ({CLEAN_TRIPS})),
    span AS (
        SELECT if(min(micros) = max(micros), 30000000, 0) AS pad, min(micros) - pad AS low, max(micros) + pad AS high
        FROM durations HAVING count(*) > 0),
    bins AS (
        SELECT bin, 60 * low + bin * (high - low) AS start_60, start_60 + high - low AS end_60
        FROM (SELECT *, unnest(range(60))::INT AS bin FROM span))
    SELECT bin, start_60 / 36e8 AS bin_start, end_60 / 36e8 AS bin_end, count(micros) AS trips
    FROM bins LEFT JOIN durations ON 60 * micros >= start_60 AND 60 * micros < end_60 + (bin = 59)::INT
    GROUP BY ALL"""

DISTANCE_DURATION_GRID = f"""
    SELECT *, trips / sum(trips) OVER (PARTITION BY miles_from) AS share_of_band
    FROM (SELECT floor(trip_distance)::INT AS miles_from, floor(trip_duration_min / 5)::INT * 5 AS minutes_from,
                 long_trip, count(*) AS trips
          FROM ({CLEAN_TRIPS}) GROUP BY ALL)"""

SPLIT_SUMMARY = f"""
    SELECT '80/20 stratified train-test split' AS split_method, 42 AS random_state, train_rows, test_rows,
           {half_up(share("train_long", "train_rows"))} AS train_long_trip_rate,
           {half_up(share("long_rows - train_long", "test_rows"))} AS test_long_trip_rate
    FROM (SELECT count(*) AS n, count(*) FILTER (long_trip = 1) AS long_rows, (n + 4) // 5 AS test_rows,
                 n - test_rows AS train_rows,
                 train_rows * long_rows // nullif(n, 0)
                     + (2 * (train_rows * long_rows % nullif(n, 0)) > n)::INT AS train_long
          FROM ({CLEAN_TRIPS}))"""
