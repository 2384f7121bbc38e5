"""Retrain the classifier as new trips arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.model.inspection import evaluate_models
from cabcast.model.linear import CURRENT, ModelStore
from cabcast.model.logistic import fit_logistic
from cabcast.model.training import (
    COPIES_COLUMN,
    MissingClassError,
    TrainingSet,
    aggregate_duplicates,
)
from cabcast.sources.literals import literal_table
from cabcast.sources.outputs import DeliveryTable, PartitionedTable
from cabcast.sources.workspace import cached
from cabcast.streaming.runner import Pace, StreamJob
from cabcast.streaming.trips import read_trip_stream
from cabcast.trips.cleaning import FIRST_MONTH, clean, cleaning_steps
from cabcast.trips.features import FEATURES, LABEL

WINDOW_MONTHS = 3

_HISTORY_SCHEMA = (
    "model_version int, first_month string, last_month string, new_trips bigint, train_rows bigint, "
    "model_inputs int, roc_auc_before double, roc_auc_after double"
)


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace | None = None,
    window_months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Retrain the classifier on the latest months after each micro-batch, and return one row per model version.

    Version 0 is trained on the first month's file. ``roc_auc_before`` evaluates the previous version
    on the new, unseen trips, so it indicates drift. ``roc_auc_after`` evaluates the new version on
    the same trips.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    refresher = ModelRefresher(spark, job.folder, window_months)
    refresher.learn(
        job.inputs.clean_trips().withColumn("file_month", F.lit(FIRST_MONTH)), version=0
    )
    trips = clean(read_trip_stream(job), cleaning_steps(month=None)).select(
        "file_month", *FEATURES.names, LABEL
    )
    job.run(
        job.each_batch(
            "model_refresh",
            trips,
            lambda batch_df, batch_id: refresher.learn(batch_df, batch_id + 1),
        )
    )
    return refresher.history.read()


class ModelRefresher:
    """Stores each batch's aggregated trips and trains a new model version on the last ``window_months`` months.

    The rolling window drops outdated traffic patterns and bounds the cost of retraining however long the
    stream has run. Each version is saved as ``version_<n>``, and the latest also as the current model.
    """

    def __init__(
        self, spark: SparkSession, folder: str, window_months: int = WINDOW_MONTHS
    ):
        self.models = ModelStore(spark, f"{folder}/refreshed_models", FEATURES)
        self.history = PartitionedTable(
            spark, f"{folder}/refresh_history", "model_version", _HISTORY_SCHEMA
        )
        self._trips_path = f"{folder}/refresh_trips"
        self._window_months = window_months

    def learn(self, trips: DataFrame, version: int) -> None:
        """Store a batch of clean trips and train model ``version``, unless a previous attempt already completed it."""
        if any(
            int(completed_version) >= version
            for completed_version in self.history.partitions()
        ):
            return
        with cached(aggregate_duplicates(trips, FEATURES, "file_month")) as batch_df:
            (new_trip_count,) = batch_df.agg(F.sum(COPIES_COLUMN)).first()
            if not new_trip_count:
                return
            trips_table = DeliveryTable(
                self._trips_path, batch_df, _sum_duplicate_counts
            )
            trips_table.put(batch_df, version)
            self._refit(trips_table.delivered(), batch_df, new_trip_count, version)

    def _refit(
        self,
        stored_df: DataFrame,
        batch_df: DataFrame,
        new_trip_count: int,
        version: int,
    ) -> None:
        months = sorted(
            month for (month,) in stored_df.select("file_month").distinct().collect()
        )[-self._window_months :]
        try:
            training_set = TrainingSet.of_compacted(
                stored_df.filter(F.col("file_month").isin(months)), FEATURES
            )
        except MissingClassError:
            return

        models_by_metric = {"roc_auc_after": fit_logistic(training_set)}
        if previous_versions := self.history.partitions():
            models_by_metric["roc_auc_before"] = self.models.load(
                f"version_{max(previous_versions, key=int)}"
            )
        metrics = evaluate_models(
            batch_df, models_by_metric, "column", for_report=False
        )
        history_row = {
            "model_version": version,
            "first_month": months[0],
            "last_month": months[-1],
            "new_trips": new_trip_count,
            "train_rows": training_set.size,
            "model_inputs": training_set.encoder.width,
            **dict(metrics.select("column", "roc_auc").collect()),
        }
        for name in (f"version_{version}", CURRENT):
            self.models.save(models_by_metric["roc_auc_after"], name)
        self.history.replace(
            literal_table(self.history.spark, [history_row], _HISTORY_SCHEMA)
        )


def _sum_duplicate_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*trips.drop(COPIES_COLUMN).columns).agg(
        F.sum(COPIES_COLUMN).alias(COPIES_COLUMN)
    )
