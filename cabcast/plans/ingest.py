"""Ingestion of monthly files and late-arriving uploads. Every job is safe to interrupt and rerun."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcast.operators import rules
from cabcast.operators.keyed import with_keys
from cabcast.plans.inputs import Inputs
from cabcast.sources.outputs import PartitionedTable, overwrite_table
from cabcast.sources.tables import DROPOFF, PICKUP, as_raw_table
from cabcast.sources.workspace import materialize, output_folder
from cabcast.streaming.runner import clone_session
from cabcast.trips.cleaning import (
    RAW_STEP,
    clean,
    cleaning_steps,
    with_duration,
    write_clean,
)
from cabcast.trips.features import DURATION, LABEL, cast_ids_to_string
from cabcast.trips.uploads import (
    TRIP_KEY,
    CorrectedTrips,
    parse_uploads,
    get_latest_uploads,
)

# Each task keeps one writer open per month partition, and only sorts its remaining rows once it reaches this limit.
_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 16}

_log = logging.getLogger(__name__)


def load_trip_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: Collection[str] = (),
) -> DataFrame:
    """Load all monthly files into a single raw table with a unified schema, and return the table.

    Months that are already loaded are skipped unless listed in ``force``.
    """
    output_path = output_folder(spark, output_dir)
    load_session = clone_session(spark, spark.conf.getAll | _WRITER_SETTINGS)
    loaded_df = load_months(
        Inputs(load_session, data_dir).all_trips(), output_path, force
    )
    return _raw_table(spark, output_path, loaded_df.schema).read()


def load_months(
    trips_df: DataFrame, output_dir: str, force: Collection[str] = ()
) -> DataFrame:
    """Write the ``file_month`` partitions that are new or listed in ``force`` to the raw table, and return the table.

    A forced month's existing rows are deleted even if there are no new rows to replace them.
    """
    raw_table = _raw_table(
        trips_df.sparkSession, output_dir, as_raw_table(trips_df).schema
    )
    raw_table.replace(
        as_raw_table(_without_months(trips_df, raw_table.partitions() - set(force))),
        force,
    )
    return raw_table.read()


def monthly_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: Collection[str] = (),
) -> DataFrame:
    """Backfill the clean trips table one month at a time, and return a summary row per month.

    A single scan produces a month's clean rows and its audit. The audit is written last and marks the month complete.
    Completed months are skipped unless listed in ``force``.
    """
    raw_df = Inputs(spark, data_dir).all_trips()
    steps = cleaning_steps(month=None)
    clean_df = cast_ids_to_string(clean(raw_df, steps))
    audit_df = rules.audit(with_duration(raw_df), steps, ["file_month"])
    output_path = output_folder(spark, output_dir)
    trips_table = PartitionedTable(
        spark, f"{output_path}/monthly_trips", "file_month", clean_df.schema
    )
    audit_table = PartitionedTable(
        spark, f"{output_path}/monthly_audits", "file_month", audit_df.schema
    )

    pending_df = (
        _without_months(raw_df, audit_table.partitions() - set(force))
        .select("file_month")
        .distinct()
    )
    pending_months = {month for (month,) in pending_df.collect()}
    for month in sorted(pending_months):
        month_audit_df = write_clean(
            raw_df.filter(F.col("file_month") == month),
            steps,
            partial(trips_table.replace_one, value=month),
        )
        audit_table.replace(month_audit_df.withColumn("file_month", F.lit(month)))
    if months_to_clear := set(force) - pending_months:
        trips_table.replace(clean_df.limit(0), months_to_clear)
        audit_table.replace(audit_df.limit(0), months_to_clear)

    raw_counts_df = (
        audit_table.read()
        .filter(F.col("step") == RAW_STEP.name)
        .selectExpr("file_month", "rows_after AS raw_rows")
    )
    clean_stats_df = (
        trips_table.read()
        .groupBy("file_month")
        .agg(
            F.count("*").alias("clean_rows"),
            F.sum(LABEL).alias("long_trips"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )
    return raw_counts_df.join(clean_stats_df, "file_month", "left").fillna(0)


def parse_trip_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse upload timestamps and compute durations. Unparseable uploads are quarantined with their raw text."""
    uploads_df = parse_uploads(Inputs(spark, data_dir).table("trip_uploads"))
    overwrite_table(
        uploads_df.filter("status = 'unreadable'").distinct(),
        f"{output_folder(spark, output_dir)}/unreadable_uploads",
    )
    return (
        with_duration(uploads_df)
        .select("upload_id", PICKUP, DROPOFF, DURATION, "status")
        .distinct()
    )


def merge_trip_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the first month's clean table, merge late-arriving and corrected trips into it, and return it."""
    inputs = Inputs(spark, data_dir)
    output_path = output_folder(spark, output_dir)
    uploads_df = parse_uploads(inputs.table("trip_uploads"))
    overwrite_table(
        uploads_df.filter("status != 'ok'").distinct(),
        f"{output_path}/unusable_uploads",
    )
    trips_table = CorrectedTrips(f"{output_path}/corrected_trips", inputs.trips())
    trips_table.merge(uploads_df)
    return trips_table.read()


def upload_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the upload merge and report daily changes to the clean trips, so a batch can be approved first.

    A valid upload is inserted or replaces the matching rows. An upload that fails a cleaning rule
    deletes the matching rows, or is ignored if there are none. The change columns are net row counts.
    """
    inputs = Inputs(spark, data_dir)
    latest_df = get_latest_uploads(parse_uploads(inputs.table("trip_uploads")))
    updates_df = materialize(
        latest_df.selectExpr(
            *TRIP_KEY, "int(is_clean) AS new", f"if(is_clean, {LABEL}, 0) AS new_long"
        )
    )
    matched_df = with_keys(inputs.clean_trips(), updates_df, TRIP_KEY).selectExpr(
        *TRIP_KEY, "1 AS old", f"{LABEL} AS old_long"
    )
    sum_exprs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("old", "old_long", "new", "new_long")
    )
    key_counts_df = (
        updates_df.unionByName(matched_df, allowMissingColumns=True)
        .groupBy(*TRIP_KEY)
        .agg(*sum_exprs)
    )
    return key_counts_df.groupBy(F.col(PICKUP).cast("date").alias("pickup_date")).agg(
        F.expr("count_if(old = 0 AND new = 1) AS inserted"),
        F.expr("count_if(old > 0 AND new = 1) AS replaced"),
        F.expr("count_if(old > 0 AND new = 0) AS removed"),
        F.expr("count_if(old = 0 AND new = 0) AS ignored"),
        F.expr("sum(new - old) AS trips_change"),
        F.expr("sum(new_long - old_long) AS long_trips_change"),
    )


def _raw_table(
    spark: SparkSession, output_dir: str, schema: StructType
) -> PartitionedTable:
    return PartitionedTable(spark, f"{output_dir}/raw_trips", "file_month", schema)


def _without_months(df: DataFrame, months: Collection[str]) -> DataFrame:
    if not months:
        return df
    _log.info("Skipping the finished months %s.", ", ".join(sorted(months)))
    return df.filter(~F.col("file_month").isin(list(months)))
