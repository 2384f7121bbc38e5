"""Operational reports on long trips and vehicle usage by time and location, for dispatch, airports and riders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcast.functions.times import hour_start, next_slot_number, slot_start
from cabcast.operators.lookup import materialize_aggregate
from cabcast.operators.quantiles import Quantile, exact_quantiles
from cabcast.operators.running import running_totals
from cabcast.plans.inputs import Inputs
from cabcast.sources.tables import DROPOFF, PICKUP
from cabcast.sources.workspace import cached
from cabcast.trips.features import AIRPORT_ZONES, DURATION, LABEL, ROUTE
from cabcast.trips.summaries import (
    describe_groups,
    long_trip_rate,
    build_trip_count_aggs,
)
from cabcast.trips.surroundings import (
    WEATHER_COLUMNS,
    build_event_coverage,
    with_borough,
    with_weather,
)

_QUARTER_HOUR = timedelta(minutes=15)


def zone_hour_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-trip rate per pickup zone, weekday and hour, ranking zones by long-trip count."""
    hour_of_week_cols = ["pickup_dayofweek", "pickup_hour"]
    zone_hour_counts = (
        Inputs(spark, data_dir)
        .clean_trips()
        .groupBy("pulocationid", *hour_of_week_cols)
        .agg(*build_trip_count_aggs())
    )
    rank = F.rank().over(
        Window.partitionBy(*hour_of_week_cols).orderBy(F.desc("long_trips"))
    )
    return zone_hour_counts.select("*", long_trip_rate(), rank.alias("zone_rank"))


def airport_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips from and to each airport by pickup hour. A trip between airports counts for both."""
    group_keys = ["airport_zone", "direction", "pickup_hour"]
    airport_endpoints = (
        Inputs(spark, data_dir)
        .clean_trips()
        .filter("airport_trip = 1")
        .selectExpr(
            "*",
            "stack(2, pulocationid, 'from', dolocationid, 'to') AS (airport_zone, direction)",
        )
        .filter(F.col("airport_zone").isin(*AIRPORT_ZONES))
    )
    return describe_groups(airport_endpoints, group_keys).select(
        *group_keys,
        "trips",
        "long_trip_rate",
        "median_duration_min",
        "median_distance_miles",
    )


def route_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each route, including its median and 90th percentile duration and long-trip rate."""
    route_stats = describe_groups(
        Inputs(spark, data_dir).clean_trips(),
        ROUTE,
        p90_duration_min=Quantile(DURATION, 0.9),
    )
    return route_stats.select(
        *ROUTE,
        "trips",
        "long_trip_rate",
        "median_distance_miles",
        "median_duration_min",
        "p90_duration_min",
    )


def vehicles_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips and long trips in progress at each 15-minute boundary, by pickup borough.

    A clean trip lasts at most three hours, so it explodes into at most twelve rows.
    """
    inputs = Inputs(spark, data_dir)
    start_slot, stop_slot = (
        next_slot_number(time_col, _QUARTER_HOUR) for time_col in (PICKUP, DROPOFF)
    )
    return (
        with_borough(inputs.clean_trips(), inputs.table("zones"))
        .select("borough", LABEL, start_slot.alias("first"), stop_slot.alias("stop"))
        .selectExpr(
            "*", "explode(if(first < stop, sequence(first, stop - 1), NULL)) AS quarter"
        )
        .groupBy("quarter", "borough")
        .agg(*build_trip_count_aggs())
        .select(
            slot_start("quarter", _QUARTER_HOUR).alias("instant"),
            "borough",
            F.col("trips").alias("trips_under_way"),
            F.col("long_trips").alias("long_trips_under_way"),
        )
    )


def zone_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per zone and hour, with the cumulative net vehicle inflow since midnight."""
    endpoints_expr = f"stack(2, pulocationid, {PICKUP}, true, dolocationid, {DROPOFF}, false) AS (location_id, time, leaves)"
    hourly_flows = (
        Inputs(spark, data_dir)
        .clean_trips()
        .selectExpr(LABEL, endpoints_expr)
        .groupBy("location_id", hour_start("time").alias("hour_start"))
        .agg(
            F.expr("count_if(leaves) AS departures"),
            F.expr(f"count_if(leaves AND {LABEL} = 1) AS long_departures"),
            F.expr("count_if(NOT leaves) AS arrivals"),
        )
    )
    daily_window = Window.partitionBy(
        "location_id", F.col("hour_start").cast("date")
    ).orderBy("hour_start")
    return hourly_flows.withColumn(
        "day_balance", F.expr("sum(arrivals - departures)").over(daily_window)
    )


def congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median ratio of trip pace (minutes per mile) to the route's median pace, per borough and hour."""
    inputs = Inputs(spark, data_dir)
    with cached(
        inputs.clean_trips().selectExpr(
            PICKUP, *ROUTE, f"{DURATION} / trip_distance AS pace"
        )
    ) as trips:
        # Safe to broadcast: cleaning leaves at most 265 x 265 routes.
        route_medians = F.broadcast(
            exact_quantiles(
                trips, ROUTE, {"usual_pace": Quantile("pace")}, continuous=True
            )
        )
        slowdowns = with_borough(
            trips.join(route_medians, list(ROUTE), "left"), inputs.table("zones")
        ).select(
            "borough",
            hour_start(PICKUP).alias("hour_start"),
            F.expr("pace / usual_pace AS slowdown"),
        )
        quantiles = {"congestion_index": Quantile("slowdown")}
        return exact_quantiles(
            slowdowns,
            ["borough", "hour_start"],
            quantiles,
            sums={"trips": "1"},
            continuous=True,
        )


def daily_long_trip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's long-trip rate per day and over a trailing seven calendar days, across all months."""
    inputs = Inputs(spark, data_dir)
    daily_counts = (
        with_borough(inputs.all_clean_trips(), inputs.table("zones"))
        .groupBy("borough", F.col(PICKUP).cast("date").alias("pickup_date"))
        .agg(*build_trip_count_aggs())
    )
    rolling_window = (
        Window.partitionBy("borough")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-6, 0)
    )
    rolling_trip_count = F.sum("trips").over(rolling_window)
    return daily_counts.select(
        "borough",
        "pickup_date",
        "trips",
        long_trip_rate(),
        rolling_trip_count.alias("week_trips"),
        (F.sum("long_trips").over(rolling_window) / rolling_trip_count).alias(
            "week_long_trip_rate"
        ),
    )


def trip_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each clean trip to the latest weather reading before pickup, with a three-hour tolerance."""
    inputs = Inputs(spark, data_dir)
    trips = with_weather(inputs.all_clean_trips(), inputs.table("weather_readings"))
    return trips.select(PICKUP, *ROUTE, LABEL, "observed_at", *WEATHER_COLUMNS)


def event_long_trip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the long-trip rate in each event's zone during the event with the zone's no-event baseline.

    Trips are counted once per segment of the zone's timeline, regardless of how many events overlap.
    An event's trip count is the zone's running total at its end minus the running total at its start.
    """
    inputs = Inputs(spark, data_dir)
    events = inputs.table("city_events")
    trip_zones = inputs.all_clean_trips().selectExpr(
        PICKUP,
        LABEL,
        "stack(2, pulocationid, nullif(dolocationid, pulocationid)) AS location_id",
    )
    # Trips outside any event are aggregated into one row per zone with a null time.
    segment_counts = materialize_aggregate(
        build_event_coverage(events)
        .locate(trip_zones.dropna(subset="location_id"), "location_id", PICKUP, "time")
        .groupBy("location_id", "time")
        .agg(*build_trip_count_aggs())
    )
    event_boundaries = events.selectExpr(
        "permit_id",
        "location_id",
        "stack(2, starts_at, -1, greatest(starts_at, ends_at), 1) AS (time, sign)",
    )
    count_cols = ("trips", "long_trips")
    baseline_exprs = {
        f"quiet_{name}": F.expr(f"if(time IS NULL, {name}, 0)") for name in count_cols
    }
    sum_cols = [*count_cols, *baseline_exprs]
    timeline = (
        segment_counts.withColumns(baseline_exprs)
        .unionByName(event_boundaries, allowMissingColumns=True)
        .fillna(0, sum_cols)
    )
    return (
        running_totals(
            timeline, ["location_id"], "time, permit_id", "date(time)", sum_cols
        )
        .filter("permit_id IS NOT NULL")
        .groupBy("permit_id")
        .agg(
            *(F.expr(f"sum(sign * {name}_running) AS {name}") for name in count_cols),
            *(F.expr(f"max({name}_running) AS {name}") for name in baseline_exprs),
        )
        .select(
            "permit_id",
            "trips",
            long_trip_rate(),
            "quiet_trips",
            F.try_divide("quiet_long_trips", "quiet_trips").alias(
                "quiet_long_trip_rate"
            ),
        )
    )
