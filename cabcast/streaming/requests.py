"""Streaming jobs that score incoming requests and track their updates and outcomes.

An update or outcome can arrive at any time, so request state never expires. State is keyed by
request, and each micro-batch reads and writes state only for the requests it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions.times import hour_start
from cabcast.streaming.newest import latest_record_changelog
from cabcast.streaming.runner import KeyedStateJob, Pace, StreamJob
from cabcast.trips.features import DURATION
from cabcast.trips.requests import (
    PREDICTION_COLUMNS,
    judge_requests,
    filter_valid_requests,
    union_request_updates,
    filter_invalid_requests,
    with_predictions,
)

_DISPATCH_GROUP_KEYS = ("pu_location_id", "hour_start")
# Decimal sums are exact, so retracting a request cancels its contribution without rounding error.
_PROBABILITY_SUM = "decimal(38, 24)"


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Append a prediction for each incoming message to a log, and return the log.

    Messages without a parseable timestamp are quarantined.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    predictions = _scored_request_stream(job).select(
        "message_id", "request_id", "sent_at", *PREDICTION_COLUMNS
    )
    invalid_requests = filter_invalid_requests(job.arrivals("trip_requests"))
    job.run(
        job.append("prediction_log", predictions),
        job.append("unreadable_request_log", invalid_requests),
    )
    return job.read_log("prediction_log", predictions)


def stream_dispatch_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Maintain running counts of requests and predicted long trips per pickup zone and hour.

    An update can move a request from one group to another. Each micro-batch stores per-group
    deltas, and the dispatch board is the sum of those deltas.
    """
    job = KeyedStateJob(spark, data_dir, output_dir, pace)
    messages = _scored_request_stream(job).withColumn(
        "hour_start", hour_start("pickup_at")
    )
    order_by = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', sent_at)"
    ), F.col("message_id")
    changes = latest_record_changelog(
        messages, "request_id", order_by, *_DISPATCH_GROUP_KEYS, "prediction", "score"
    ).selectExpr(
        *_DISPATCH_GROUP_KEYS,
        "sign AS requests",
        "sign * prediction AS predicted_long",
        f"cast(sign * score AS {_PROBABILITY_SUM}) AS probability_sum",
    )
    board = job.keep_changes("dispatch_board", changes, sum_board_changes)
    return board.filter("requests > 0").selectExpr(
        *_DISPATCH_GROUP_KEYS,
        "requests",
        "predicted_long",
        "double(probability_sum) / requests AS mean_probability",
    )


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Maintain a verdict per request as its messages and outcome reports arrive, in either order."""
    job = KeyedStateJob(spark, data_dir, output_dir, pace)
    verdicts = judge_requests(
        union_request_updates(
            _scored_request_stream(job), job.arrivals("request_outcomes")
        )
    )
    return job.keep_changes("request_verdicts", verdicts, judge_requests).selectExpr(
        "request_id",
        "message.message_id",
        "prediction AS predicted_long_trip_class",
        f"report.{DURATION}",
        "verdict",
    )


def sum_board_changes(changes: DataFrame) -> DataFrame:
    """Sum the dispatch board deltas by pickup zone and hour."""
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("requests", "predicted_long", "probability_sum")
    )
    return changes.groupBy(*_DISPATCH_GROUP_KEYS).agg(*sum_exprs)


def _scored_request_stream(job: StreamJob) -> DataFrame:
    return with_predictions(
        filter_valid_requests(job.arrivals("trip_requests")), job.inputs.current_model()
    )
