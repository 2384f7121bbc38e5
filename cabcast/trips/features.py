"""Feature and label definitions shared by training and scoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions.times import hour_of, weekday_of
from cabcast.model.encoder import Features
from cabcast.sources.literals import literal_table

SEED = 42
LONG_TRIP_MINUTES = 30
AIRPORT_ZONES = (1, 132, 138)

DURATION = "trip_duration_min"
LABEL = "long_trip"
ROUTE = ("pulocationid", "dolocationid")
# To avoid target leakage, use only values known at pickup: never the duration, dropoff time or fare.
FEATURES = Features(
    numeric=(
        "trip_distance",
        "passenger_count",
        "pickup_hour",
        "pickup_dayofweek",
        "is_weekend",
        "airport_trip",
    ),
    ids=("vendorid", "ratecodeid", "pulocationid", "dolocationid"),
    label=LABEL,
)

CATALOG_SCHEMA = "column string, type string, source string, purpose string"
_CATALOG = (
    (
        DURATION,
        "derived numeric",
        "dropoff − pickup, in minutes",
        "Decides cleaning and the label; never an input.",
    ),
    (
        "pickup_hour",
        "derived numeric",
        "clock hour of the pickup, 0–23",
        "Tells rush hours from quiet ones.",
    ),
    (
        "pickup_dayofweek",
        "derived numeric",
        "pickup weekday, Monday 0 to Sunday 6",
        "Follows the weekly rhythm.",
    ),
    (
        "is_weekend",
        "derived binary",
        "pickup on a Saturday or Sunday",
        "Marks the days without commuters.",
    ),
    (
        "airport_trip",
        "derived binary",
        f"either zone in {AIRPORT_ZONES}",
        "Marks runs to or from an airport.",
    ),
    (
        LABEL,
        "target binary",
        f"{LONG_TRIP_MINUTES} minutes or more",
        'What the model predicts: 1 means "long".',
    ),
    (
        ", ".join(FEATURES.ids),
        "converted categorical",
        "ids as integer text",
        "Names, not amounts: one-hot encoded.",
    ),
)


def with_pickup_features(trips: DataFrame, pickup_column: str) -> DataFrame:
    """Add the hour, weekday and weekend flag derived from ``pickup_column``, plus the airport flag."""
    features_df = trips.select(
        "*",
        hour_of(pickup_column).alias("pickup_hour"),
        weekday_of(pickup_column).alias("pickup_dayofweek"),
    )
    return features_df.selectExpr(
        "*",
        "if(pickup_dayofweek >= 5, 1, 0) AS is_weekend",
        f"if(pulocationid IN {AIRPORT_ZONES} OR dolocationid IN {AIRPORT_ZONES}, 1, 0) AS airport_trip",
    )


def is_long(duration_minutes: Column) -> Column:
    """Return the label for a duration: 1 for a long trip, otherwise 0."""
    return (duration_minutes >= LONG_TRIP_MINUTES).cast("int")


def cast_ids_to_string(trips: DataFrame) -> DataFrame:
    """Cast the id columns to strings for published tables. Jobs join and shuffle them as integers."""
    return trips.withColumns({name: F.expr(f"string({name})") for name in FEATURES.ids})


def feature_catalog(spark: SparkSession) -> DataFrame:
    """Return a table of the type, source and purpose of each derived column."""
    fields = ("column", "type", "source", "purpose")
    return literal_table(
        spark,
        (dict(zip(fields, entry, strict=True)) for entry in _CATALOG),
        CATALOG_SCHEMA,
    )
