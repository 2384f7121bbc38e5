"""Parse late-arriving trips, uploaded after their monthly file, and merge them into the clean table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.functions.times import format_month, parse_time
from cabcast.operators.keyed import latest_per_key, without_keys
from cabcast.operators.rules import passes_all
from cabcast.sources.literals import literal_table
from cabcast.sources.outputs import DeliveryTable, PartitionedTable
from cabcast.sources.tables import DROPOFF, PICKUP, SCHEMAS, conform_trips
from cabcast.sources.workspace import materialize
from cabcast.trips.cleaning import (
    FIRST_MONTH,
    clean,
    cleaning_steps,
    with_duration,
    with_features,
)
from cabcast.trips.features import cast_ids_to_string

# The deduplication key for trips, and the ordering columns that determine a trip's latest upload.
TRIP_KEY = ("vendorid", PICKUP, "pulocationid", "dolocationid")
_UPLOAD_ORDER = ("received_at", "upload_id")


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse both timestamps, keep the raw strings in ``pickup_text`` and ``dropoff_text``, and add a ``status``.

    The status is 'unreadable' if either string fails to parse, else 'missing' if either is null, else 'ok'.
    """
    raw_cols = {PICKUP: "pickup_text", DROPOFF: "dropoff_text"}
    is_unparseable = " OR ".join(
        f"{raw_col} IS NOT NULL AND {ts_col} IS NULL"
        for ts_col, raw_col in raw_cols.items()
    )
    is_missing = " OR ".join(f"{raw_col} IS NULL" for raw_col in raw_cols.values())
    return (
        uploads.withColumnsRenamed(raw_cols)
        .withColumns(
            {ts_col: parse_time(raw_col) for ts_col, raw_col in raw_cols.items()}
        )
        .selectExpr(
            "*",
            f"CASE WHEN {is_unparseable} THEN 'unreadable' WHEN {is_missing} THEN 'missing' ELSE 'ok' END status",
        )
    )


def newest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each trip, regardless of duplicates or arrival order."""
    return latest_per_key(uploads, TRIP_KEY, _UPLOAD_ORDER)


def get_latest_uploads(
    parsed_uploads: DataFrame, month: str = FIRST_MONTH
) -> DataFrame:
    """Return the latest valid upload for each trip in ``month``, with the clean table's columns and ``is_clean``."""
    # An upload from another month can neither match a stored trip nor pass the cleaning rules.
    latest_uploads = newest_uploads(
        _filter_valid_uploads(parsed_uploads.filter(format_month(PICKUP) == month))
    )
    is_clean = passes_all(cleaning_steps(month)).eqNullSafe(True)
    return with_features(with_duration(latest_uploads).withColumn("is_clean", is_clean))


def upsert_uploads(trips: DataFrame, parsed_uploads: DataFrame) -> DataFrame:
    """Upsert each trip's latest valid upload into the raw ``trips``, even if it fails the cleaning rules."""
    latest_uploads = materialize(
        newest_uploads(_filter_valid_uploads(parsed_uploads)).drop(*_UPLOAD_ORDER)
    )
    return without_keys(trips, latest_uploads, TRIP_KEY).unionByName(latest_uploads)


class CorrectedTrips:
    """A merge-on-read table of one month's clean trips, where uploads act as inserts, updates and deletes.

    The monthly file's clean rows are written once to ``from_file``, and each batch appends only its latest
    upload per trip to ``uploads``. On read, these replace the matching trips. A latest upload that fails the
    cleaning rules is kept as a tombstone, so that an older, late-arriving upload cannot restore the trip.
    """

    def __init__(self, path: str, trips: DataFrame, month: str = FIRST_MONTH):
        """Open the table, initializing ``from_file`` with the cleaned ``trips`` if it is empty."""
        spark, self._month = trips.sparkSession, month
        clean_trips = clean(trips, cleaning_steps(month)).withColumn(
            "file_month", F.lit(month)
        )
        self._from_file = PartitionedTable(
            spark, f"{path}/from_file", "file_month", clean_trips.schema
        )
        if not self._from_file.partitions():
            self._from_file.replace(clean_trips)
        empty_uploads = parse_uploads(literal_table(spark, [], SCHEMAS["trip_uploads"]))
        self._uploads = DeliveryTable(
            f"{path}/uploads", get_latest_uploads(empty_uploads, month), newest_uploads
        )

    def merge(self, parsed_uploads: DataFrame) -> None:
        """Merge one batch of parsed uploads. Idempotent, and batches may arrive in any order."""
        self._uploads.add(get_latest_uploads(parsed_uploads, self._month))

    def read(self) -> DataFrame:
        """Return the clean trips with their source ``upload_id``, which is null for rows from the monthly file."""
        unchanged_trips = without_keys(
            self._from_file.read().drop("file_month"),
            self._uploads.delivered(),
            TRIP_KEY,
        )
        uploaded_trips = (
            self._uploads.read().filter("is_clean").drop("received_at", "is_clean")
        )
        return cast_ids_to_string(
            unchanged_trips.unionByName(uploaded_trips, allowMissingColumns=True)
        )


def _filter_valid_uploads(parsed_uploads: DataFrame) -> DataFrame:
    return conform_trips(
        parsed_uploads.filter("status = 'ok'"),
        received_at="timestamp_ntz",
        upload_id="bigint",
    )
