"""Score planned-trip requests and completed trips with a saved model."""

import logging
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions.numbers import nan_to_null
from cabcast.model.inspection import largest_contributions
from cabcast.model.linear import CURRENT, LinearModel, ModelStore
from cabcast.operators.running import number_rows
from cabcast.plans.inputs import Inputs
from cabcast.plans.run import run_folders, run_training, read_model_summary
from cabcast.sources.outputs import DeliveryTable, overwrite_table
from cabcast.sources.tables import PICKUP, REQUEST_FIELDS
from cabcast.sources.workspace import output_folder
from cabcast.trips.cleaning import FIRST_MONTH
from cabcast.trips.features import FEATURES, LABEL, cast_ids_to_string
from cabcast.trips.requests import (
    MESSAGE_ORDER,
    PREDICTION_COLUMNS,
    create_requests_df,
    newest_messages,
    filter_valid_requests,
    filter_invalid_requests,
    with_predictions,
    with_request_features,
)

EXPLAINED_FEATURES = 3
# Test metrics attached to each prediction: output column -> (run summary section, field, data type).
_TEST_RESULTS = {
    "train_rows": ("train_test_split", "train_rows", "bigint"),
    "test_rows": ("train_test_split", "test_rows", "bigint"),
    "model_recall": ("logistic_regression", "recall", "double"),
    "model_roc_auc": ("logistic_regression", "roc_auc", "double"),
}

_log = logging.getLogger(__name__)


class ScoringResult(NamedTuple):
    """Scored requests, and the requests quarantined because their timestamp cannot be parsed."""

    predictions: DataFrame
    set_aside: DataFrame


def load_or_train(
    spark: SparkSession,
    trips_path: str | None,
    report_dir: str,
    model_dir: str,
    month: str = FIRST_MONTH,
) -> LinearModel:
    """Load the current model from ``model_dir``, first running unsampled training if it is missing."""
    model_store = ModelStore(spark, model_dir, FEATURES)
    if trips_path and CURRENT not in model_store.names():
        _log.info(
            "%s holds no model, so one is trained on %s. Reports go to %s.",
            model_dir,
            trips_path,
            report_dir,
        )
        run_training(
            spark, trips_path, report_dir, model_dir, sample_size=0, month=month
        )
    return model_store.load()


def predict(
    model: LinearModel,
    requests: DataFrame | Iterable[Mapping[str, Any]],
    output_dir: str | None = None,
    with_features: bool = False,
) -> ScoringResult:
    """Score a DataFrame of messages or a list of requests, numbering the scored trips in each batch from 1.

    Request fields are returned as sent, and ``with_features`` adds the ten model features as the struct
    ``features``. For list input, ``message_id`` is the position in the list. Requests with an unparseable
    timestamp are quarantined to ``unreadable_requests`` in ``output_dir`` and returned separately.
    """
    if not isinstance(requests, DataFrame):
        requests = create_requests_df(model.terms.sparkSession, requests)
    numbered_df = number_rows(
        filter_valid_requests(requests), ["batch_id"], "message_id", "trip_number"
    )
    request_cols = (
        nan_to_null(name).alias(name) if dtype == "double" else name
        for name, dtype in REQUEST_FIELDS.items()
    )
    scored_df = cast_ids_to_string(
        with_predictions(
            numbered_df.withColumn("as_sent", F.struct(*request_cols)), model
        )
    )
    feature_cols = (
        [F.struct(*FEATURES.names).alias("features")] if with_features else []
    )
    predictions_df = scored_df.select(
        "message_id",
        "batch_id",
        "trip_number",
        "as_sent.*",
        *PREDICTION_COLUMNS,
        *feature_cols,
    )
    return ScoringResult(
        predictions_df, quarantine_unreadable_requests(requests, output_dir)
    )


def predict_new_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and number every batch of requests, training the model first if it is missing.

    Uses the model that ``train_and_evaluate`` saves for the same trips and ``output_dir``.
    """
    inputs = Inputs(spark, data_dir)
    model = load_or_train(
        spark,
        inputs.path("trips"),
        *run_folders(spark, inputs.path("trips"), output_dir),
    )
    return predict(model, inputs.table("trip_requests"), output_dir).predictions


def prediction_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests: Iterable[Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Return each prediction with its ten features and the model's test metrics, for review.

    Uses the same model as ``predict_new_trips`` and reads the metrics from its run summary. They are null for a
    model without matching reports, such as one saved by ``fit_logistic``, which skips evaluation. If given,
    ``requests`` is scored instead of the ``trip_requests`` table.
    """
    inputs = Inputs(spark, data_dir)
    messages_df = (
        inputs.table("trip_requests")
        if requests is None
        else create_requests_df(spark, requests)
    )
    report_dir, model_dir = run_folders(spark, inputs.path("trips"), output_dir)
    model = load_or_train(spark, inputs.path("trips"), report_dir, model_dir)
    if not (summary := read_model_summary(model, report_dir)):
        _log.warning(
            "%s has no reports of the model in %s, so its test results are null.",
            report_dir,
            model_dir,
        )
    metric_cols = (
        F.lit(summary and summary[section][field]).cast(dtype).alias(name)
        for name, (section, field, dtype) in _TEST_RESULTS.items()
    )
    quarantine_unreadable_requests(messages_df, output_dir)
    scored_df = cast_ids_to_string(
        with_predictions(filter_valid_requests(messages_df), model)
    )
    return scored_df.select(
        "message_id",
        *FEATURES.names,
        "predicted_long_trip_class",
        "long_trip_probability",
        *metric_cols,
    )


def request_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ten model features for each request, derived exactly as in training."""
    features_df = with_request_features(
        filter_valid_requests(_load_requests(Inputs(spark, data_dir), output_dir))
    )
    return cast_ids_to_string(
        features_df.select("message_id", "pickup_at", *FEATURES.names)
    )


def score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the saved model's predicted class, label and probability for each valid request."""
    inputs = Inputs(spark, data_dir)
    scored_df = with_predictions(
        filter_valid_requests(_load_requests(inputs, output_dir)),
        inputs.current_model(),
    )
    return scored_df.select("message_id", "request_id", *PREDICTION_COLUMNS)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features with the largest absolute contribution to each request's long-trip risk."""
    inputs = Inputs(spark, data_dir)
    features_df = with_request_features(
        filter_valid_requests(inputs.table("trip_requests"))
    )
    return largest_contributions(
        features_df, inputs.current_model(), "message_id", EXPLAINED_FEATURES
    )


def upsert_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Upsert the latest prediction for each request into the predictions table, and return the table.

    Messages are committed in up to ``deliveries`` batches, oldest first, so that a large backlog
    becomes visible incrementally.
    """
    inputs = Inputs(spark, data_dir)
    model = inputs.current_model()
    output_cols = [
        "request_id",
        "message_id",
        "sent_at",
        "pickup_at",
        "predicted_long_trip_class",
        "long_trip_probability",
    ]
    messages_df = inputs.table("trip_requests")
    scored_df = with_predictions(filter_valid_requests(messages_df), model).select(
        *output_cols
    )
    table = DeliveryTable(
        f"{output_folder(spark, output_dir)}/predictions", scored_df, newest_messages
    )
    for date_filter in _sent_date_range_filters(messages_df, deliveries):
        table.add(scored_df.filter(date_filter))
    return table.read()


def amendment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a request's prediction changes between its first and latest valid message.

    Returns one row per date on which requests were first sent. Initial predictions that often flip are not actionable.
    """
    inputs = Inputs(spark, data_dir)
    prediction_struct = F.struct(*MESSAGE_ORDER, "prediction", "score")
    requests_df = (
        with_predictions(
            filter_valid_requests(inputs.table("trip_requests")), inputs.current_model()
        )
        .groupBy("request_id")
        .agg(
            F.min(prediction_struct).alias("oldest"),
            F.max(prediction_struct).alias("newest"),
        )
    )
    return requests_df.groupBy(F.expr("date(oldest.sent_at) AS sent_date")).agg(
        F.count("*").alias("requests"),
        F.expr("count_if(newest.message_id != oldest.message_id) AS sent_again"),
        F.expr("count_if(newest.prediction > oldest.prediction) AS turned_long"),
        F.expr("count_if(newest.prediction < oldest.prediction) AS turned_short"),
        F.expr("avg(abs(newest.score - oldest.score)) AS mean_probability_change"),
    )


def score_later_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean trip from the later months with the saved model's prediction and the true label."""
    scored_df = Inputs(spark, data_dir).scored_later_trips()
    return cast_ids_to_string(
        scored_df.select(
            "file_month",
            PICKUP,
            *FEATURES.names,
            LABEL,
            "margin",
            "score",
            "prediction",
        )
    )


def quarantine_unreadable_requests(
    requests_df: DataFrame, output_dir: str | None
) -> DataFrame:
    """Write requests with an unparseable timestamp to ``unreadable_requests``, and return them."""
    return overwrite_table(
        filter_invalid_requests(requests_df),
        f"{output_folder(requests_df.sparkSession, output_dir)}/unreadable_requests",
    )


def _load_requests(inputs: Inputs, output_dir: str | None) -> DataFrame:
    """Read all requests, and quarantine a copy of those with an unparseable timestamp."""
    requests_df = inputs.table("trip_requests")
    quarantine_unreadable_requests(requests_df, output_dir)
    return requests_df


def _sent_date_range_filters(
    messages_df: DataFrame, num_ranges: int
) -> Iterator[Column]:
    """Return filters for up to ``num_ranges`` evenly sized sent-date ranges that together cover all messages."""
    sent_day = F.unix_date(F.col("sent_at").cast("date"))
    min_day, max_day = (
        bound or 0
        for bound in messages_df.agg(F.min(sent_day), F.max(sent_day)).first()
    )
    boundaries = (
        min_day + (max_day + 1 - min_day) * i // num_ranges
        for i in range(num_ranges + 1)
    )
    return (
        sent_day.between(start, end - 1)
        for start, end in pairwise(boundaries)
        if start < end
    )
