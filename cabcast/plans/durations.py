"""Trip duration estimates, in minutes, for trip requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions.numbers import double_literal
from cabcast.model.encoder import Features
from cabcast.model.quantile_model import QuantileModel
from cabcast.operators.lookup import materialize_lookup
from cabcast.operators.parallel import run_concurrently
from cabcast.operators.quantiles import Quantile, exact_quantiles
from cabcast.plans.inputs import Inputs
from cabcast.plans.scoring import quarantine_unreadable_requests
from cabcast.trips.cleaning import (
    DISTANCE_LIMITS_MILES,
    DURATION_LIMITS_MIN,
    PASSENGER_LIMITS,
)
from cabcast.trips.features import DURATION, FEATURES, LABEL
from cabcast.trips.requests import (
    filter_valid_requests,
    get_reported_durations,
    with_request_features,
)

DURATION_QUANTILES = {"typical_min": 0.5, "bad_case_min": 0.9}
# Model log duration because traffic effects are multiplicative. Hour of week captures the weekend and hour effects.
_DURATION_FEATURES = Features(
    numeric=("log_miles", "log_miles_squared", "passengers", "airport_trip"),
    ids=(*FEATURES.ids, "hour_of_day", "hour_of_week"),
    label=LABEL,
)


def trip_duration_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return p50 and p90 duration estimates for each request, with a simple baseline and the reported duration.

    ``typical_min`` estimates the median and ``bad_case_min`` the 90th percentile; both are fitted on the first
    month's clean trips only. ``baseline_min`` is the median for trips in the same one-mile distance bucket,
    falling back to the overall median. Requests with an unparseable pickup time are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    trips_df = inputs.clean_trips()
    requests_df = inputs.table("trip_requests")
    model, medians_df, _ = run_concurrently(
        spark,
        lambda: fit_duration_model(trips_df),
        lambda: _medians_by_miles(trips_df),
        lambda: quarantine_unreadable_requests(requests_df, output_dir),
    )
    overall_median = medians_df.filter("miles IS NULL").first().median
    return (
        with_duration_estimates(
            with_request_features(filter_valid_requests(requests_df)), model
        )
        .join(medians_df, F.floor("trip_distance") == F.col("miles"), "left")
        .join(
            materialize_lookup(
                get_reported_durations(inputs.table("request_outcomes"))
            ),
            "request_id",
            "left",
        )
        .selectExpr(
            "message_id",
            "request_id",
            *DURATION_QUANTILES,
            f"coalesce(median, {double_literal(overall_median)}) AS baseline_min",
            f"{DURATION} AS actual_min",
        )
    )


def fit_duration_model(trips_df: DataFrame) -> QuantileModel:
    """Fit a model for the ``DURATION_QUANTILES`` of log duration on the ten features of clean trips."""
    train_df = _with_duration_features(trips_df).withColumn(
        "log_minutes", F.ln(DURATION)
    )
    return QuantileModel.fit(
        train_df, _DURATION_FEATURES, "log_minutes", DURATION_QUANTILES
    )


def with_duration_estimates(df: DataFrame, model: QuantileModel) -> DataFrame:
    """Add ``DURATION_QUANTILES`` estimates in minutes, clamped to the valid range. ``df`` needs the ten features."""
    estimate_exprs = (
        f"{_clamped(f'exp({name})', DURATION_LIMITS_MIN)} AS {name}"
        for name in DURATION_QUANTILES
    )
    return model.estimate(_with_duration_features(df)).selectExpr(
        *df.columns, *estimate_exprs
    )


def _with_duration_features(df: DataFrame) -> DataFrame:
    """Add the duration model's features, clamping numeric inputs to the training ranges to avoid extrapolation."""
    return df.selectExpr(
        "*",
        f"ln({_clamped('trip_distance', DISTANCE_LIMITS_MILES)}) AS log_miles",
        "log_miles * log_miles AS log_miles_squared",
        f"{_clamped('passenger_count', PASSENGER_LIMITS)} AS passengers",
        "24 * is_weekend + pickup_hour AS hour_of_day",
        "24 * pickup_dayofweek + pickup_hour AS hour_of_week",
    )


def _clamped(value: str, limits: tuple[float, float]) -> str:
    return f"nvl2({value}, least(greatest({value}, {limits[0]}D), {limits[1]}D), NULL)"


def _medians_by_miles(trips_df: DataFrame) -> DataFrame:
    """Return the median duration per one-mile bucket; the row with null ``miles`` holds the overall median."""
    exploded_df = trips_df.selectExpr(
        DURATION, "explode(array(floor(trip_distance), NULL)) AS miles"
    )
    return materialize_lookup(
        exact_quantiles(exploded_df, ["miles"], {"median": Quantile(DURATION)})
    )
