"""Trip prediction requests: feature preparation, scoring, and evaluation against reported outcomes."""

from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions.numbers import (
    finite_or_null,
    format_percent,
    quantize_probability,
    truncate,
)
from cabcast.functions.times import minutes_between, parse_time
from cabcast.model.linear import LinearModel
from cabcast.operators.keyed import latest_per_key
from cabcast.operators.rules import AuditStep
from cabcast.sources.literals import literal_table
from cabcast.sources.tables import REQUEST_FIELDS, SCHEMAS
from cabcast.trips.cleaning import (
    DISTANCE_LIMITS_MILES,
    DURATION_LIMITS_MIN,
    PASSENGER_LIMITS,
    RATE_CODES,
    ZONE_ID_LIMITS,
    range_rule,
)
from cabcast.trips.features import DURATION, LABEL, is_long, with_pickup_features

# Display labels for predicted classes 0 and 1.
PREDICTION_LABELS = ("Short trip: under 30 minutes", "Long trip: 30 minutes or more")
PREDICTION_COLUMNS = (
    "prediction_label",
    "predicted_long_trip_class",
    "long_trip_probability",
    "long_trip_probability_percent",
)
# Ordering columns for a request's messages; the latest message sorts last.
MESSAGE_ORDER = ("sent_at", "message_id")

# Audit only: these steps count requests outside the training ranges, but those requests are still scored.
TRAINING_RANGE_STEPS = (
    AuditStep("01_raw_load", "Read every message."),
    AuditStep(
        "02_readable_time", "Require a readable pickup time.", "pickup_at IS NOT NULL"
    ),
    range_rule(
        "03_distance", "a distance in miles", "trip_distance", DISTANCE_LIMITS_MILES
    ),
    range_rule(
        "04_passengers", "a passenger count", "passenger_count", PASSENGER_LIMITS
    ),
    AuditStep(
        "05_ratecode", "Require a standard rate code.", f"ratecode_id IN {RATE_CODES}"
    ),
    range_rule("06_pickup_zone", "a pickup zone", "pu_location_id", ZONE_ID_LIMITS),
    range_rule("07_dropoff_zone", "a dropoff zone", "do_location_id", ZONE_ID_LIMITS),
)


def create_requests_df(
    spark: SparkSession, requests: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a single batch of messages from mappings of request fields, assigning ids in input order.

    Timestamps may be strings or datetimes (taken as wall-clock time). Numbers and ids may be strings.
    """
    messages = []
    for index, request in enumerate(requests, start=1):
        if unknown_fields := request.keys() - REQUEST_FIELDS.keys():
            raise ValueError(
                f"request {index} has unknown fields: {', '.join(sorted(unknown_fields))}"
            )
        try:
            fields = {
                name: _coerce_field_value(value, REQUEST_FIELDS[name])
                for name, value in request.items()
            }
        except (TypeError, ValueError) as error:
            raise ValueError(f"request {index}: {error}") from error
        messages.append(
            {"message_id": index, "request_id": index, "batch_id": 1, **fields}
        )
    return literal_table(spark, messages, SCHEMAS["trip_requests"])


def with_pickup_time(requests: DataFrame) -> DataFrame:
    """Add ``pickup_at``, which is null if ``pickup_datetime`` cannot be parsed."""
    return requests.withColumn("pickup_at", parse_time("pickup_datetime"))


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the messages with a parseable pickup time, adding ``pickup_at``."""
    return with_pickup_time(requests).where("pickup_at IS NOT NULL")


def filter_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the messages with a missing or unparseable pickup time, unchanged."""
    return with_pickup_time(requests).where("pickup_at IS NULL").drop("pickup_at")


def with_request_features(messages: DataFrame) -> DataFrame:
    """Add the ten model features to valid messages. Missing values stay null for the model to impute."""
    feature_cols = {
        "trip_distance": finite_or_null(F.col("trip_distance")),
        "passenger_count": truncate(finite_or_null(F.col("passenger_count"))),
        "vendorid": F.col("vendor_id"),
        "ratecodeid": F.col("ratecode_id"),
        "pulocationid": F.col("pu_location_id"),
        "dolocationid": F.col("do_location_id"),
    }
    return with_pickup_features(messages.withColumns(feature_cols), "pickup_at")


def with_predictions(messages: DataFrame, model: LinearModel) -> DataFrame:
    """Score valid messages, adding their features, the unrounded ``score`` and the ``PREDICTION_COLUMNS``."""
    basis_points = quantize_probability(F.col("score"), 4)
    prediction_cols = {
        "prediction_label": F.get(F.lit(list(PREDICTION_LABELS)), "prediction"),
        "predicted_long_trip_class": F.col("prediction"),
        "long_trip_probability": basis_points / 10**4,
        "long_trip_probability_percent": format_percent(basis_points),
    }
    return model.score(with_request_features(messages)).withColumns(prediction_cols)


def newest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each request, regardless of duplicates or arrival order."""
    return latest_per_key(messages, ["request_id"], MESSAGE_ORDER)


def union_request_updates(predictions: DataFrame, reports: DataFrame) -> DataFrame:
    """Union scored messages and outcome reports into ``request_id``, ``message`` and ``report`` columns.

    Each struct starts with its ordering fields, so ``max`` selects the latest record. The two sides
    can then be matched in a single aggregation, which avoids join skew on hot request ids.
    """
    messages = predictions.select(
        "request_id",
        F.struct(*MESSAGE_ORDER, "pickup_at", "prediction").alias("message"),
    )
    outcomes = reports.select("request_id", _build_report_struct().alias("report"))
    return messages.unionByName(outcomes, allowMissingColumns=True)


def judge_requests(news: DataFrame) -> DataFrame:
    """Return each request's latest ``message`` and ``report``, with its ``prediction``, true label and ``verdict``."""
    latest_updates = news.groupBy("request_id").agg(
        F.max("message").alias("message"), F.max("report").alias("report")
    )
    duration = F.col(f"report.{DURATION}")
    prediction = F.col("message.prediction")
    label = F.when(duration.between(*DURATION_LIMITS_MIN), is_long(duration))
    verdict = (
        F.when(F.isnull("message"), "unrequested")
        .when(F.isnull("report"), "unreported")
        .when(label.isNull(), "unusable")
        .when(label == prediction, "right")
        .otherwise("wrong")
    )
    return latest_updates.withColumns(
        {"prediction": prediction, LABEL: label, "verdict": verdict}
    )


def get_reported_durations(reports: DataFrame) -> DataFrame:
    """Return the duration from each request's latest report, dropping requests where it is out of range."""
    latest_durations = reports.groupBy("request_id").agg(
        F.max(_build_report_struct())[DURATION].alias(DURATION)
    )
    return latest_durations.where(F.col(DURATION).between(*DURATION_LIMITS_MIN))


def _build_report_struct() -> Column:
    return F.struct(
        "reported_at", minutes_between("pickup_at", "dropoff_at").alias(DURATION)
    )


def _coerce_field_value(value: Any, data_type: str) -> str | float | int | None:
    if pd.isna(value):
        return None
    if data_type == "string":
        is_datetime = isinstance(value, date | np.datetime64)
        return str(
            pd.Timestamp(value).tz_localize(None).floor("us") if is_datetime else value
        )
    if value == "":
        return None
    number = float(value)
    if data_type == "int" and not (number.is_integer() and abs(number) < 2**31):
        raise ValueError(f"{value!r} is not an id")
    return int(number) if data_type == "int" else number
