"""Enrich trips with borough, weather and city event data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.functions.numbers import nan_to_null
from cabcast.operators.intervals import Coverage, join_as_of
from cabcast.sources.tables import PICKUP
from cabcast.trips.cleaning import ZONE_ID_LIMITS

UNKNOWN_BOROUGH = "Unknown"
WEATHER_COLUMNS = ("temperature_c", "precipitation_mm", "wind_kmh")
MAX_READING_AGE = timedelta(hours=3)
EVENT_FLAG = "during_event"


def with_zone(trips: DataFrame, zones: DataFrame, *zone_cols: str) -> DataFrame:
    """Left join pickup zone columns onto clean trips or per-``pulocationid`` aggregates; null if unmatched."""
    # Zone ids are unique and clean trips only use ids in this range, which bounds the broadcast size.
    zone_lookup = zones.filter(F.col("location_id").between(*ZONE_ID_LIMITS)).select(
        "location_id", *zone_cols
    )
    return trips.join(
        F.broadcast(zone_lookup), F.expr("pulocationid = location_id"), "left"
    ).drop("location_id")


def with_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup zone's ``borough``, filling nulls with ``UNKNOWN_BOROUGH``."""
    return with_zone(trips, zones, "borough").fillna(UNKNOWN_BOROUGH, "borough")


def with_weather(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``observed_at`` and the weather columns from the latest reading as of pickup, unless it is stale."""
    readings = readings.select(
        "observed_at", *(nan_to_null(name).alias(name) for name in WEATHER_COLUMNS)
    )
    return join_as_of(
        trips, PICKUP, readings, "observed_at", MAX_READING_AGE, slot=timedelta(hours=1)
    )


def build_event_coverage(events: DataFrame) -> Coverage:
    """Build the time intervals during which each zone has at least one active event."""
    return Coverage.of(
        events, "location_id", "starts_at", "ends_at", slot=timedelta(days=1)
    )


def with_event_flag(trips: DataFrame, coverage: Coverage) -> DataFrame:
    """Add a flag that is 1 if an event was active in the pickup or dropoff zone at pickup time, else 0."""
    joined = coverage.locate(trips, "pulocationid", PICKUP, "_at_pickup")
    joined = coverage.locate(joined, "dolocationid", PICKUP, "_at_dropoff")
    return joined.selectExpr(
        *trips.columns,
        f"int(coalesce(_at_pickup, _at_dropoff) IS NOT NULL) AS {EVENT_FLAG}",
    )
