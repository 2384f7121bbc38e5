"""Tests for reading Parquet files whose schemas differ from each other or from the declared schema."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cabcast.plans import cleaning, ingest, scoring, training
from cabcast.plans.inputs import Inputs
from cabcast.sources import footers
from cabcast.sources.tables import PICKUP, read_trips
from cabcast.streaming.requests import stream_score_requests
from cabcast.streaming.runner import Pace
from tests.comparing import values
from tests.records import at, make_later_trip, request, make_trip, write_tables


def read_first_file(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet/part-1.parquet"))


def add_file(data_dir, table_name, rows, filename="z odd [1].parquet", **options):
    staging_path = Path(data_dir, f"{table_name}.parquet/_arriving")
    pq.write_table(rows, staging_path, **options)
    staging_path.rename(staging_path.with_name(filename))


def cast_columns(rows, **types):
    return rows.cast(
        pa.schema(
            [(field.name, types.get(field.name, field.type)) for field in rows.schema]
        )
    )


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (cleaning.clean_trips, "trips", "fare_amount"),
        (cleaning.preprocess_with_audit, "trips", "extra"),
        (training.train_and_evaluate, "trips", "vendorid"),
        (ingest.load_trip_files, "later_trips", "file_month"),
        (scoring.score_requests, "trip_requests", "trip_distance"),
        (stream_score_requests, "trip_requests", "vendor_id"),
    ],
)
def test_missing_column_error_names_file_and_column(
    spark, tmp_path, job, table, column
):
    data_dir = write_tables(
        tmp_path,
        trips=[make_trip()],
        later_trips=[make_later_trip()],
        trip_requests=[request(1)],
    )
    add_file(data_dir, table, read_first_file(data_dir, table).drop_columns(column))
    with pytest.raises(
        ValueError, match=rf"z odd \[1\].parquet lack the columns: {column}"
    ):
        job(spark, data_dir)


def test_running_stream_fails_on_file_with_missing_column(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", trip_requests=[request(1, trip_distance=None)]
    )
    trigger = Pace("1 second")
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_score_requests, spark, data_dir, str(tmp_path), trigger
        )
        try:
            while (
                not (tmp_path / "checkpoints/prediction_log/commits/0").exists()
                and time.monotonic() < deadline
            ):
                assert not future.done(), future.exception()
                time.sleep(0.2)
            incomplete_table = read_first_file(data_dir, "trip_requests").drop_columns(
                "trip_distance"
            )
            add_file(data_dir, "trip_requests", incomplete_table, "z")
            with pytest.raises(
                StreamingQueryException, match="/z lack the columns: trip_distance"
            ):
                future.result(timeout=60)
        finally:
            trigger.stop.set()
    assert spark.read.parquet(f"{tmp_path}/prediction_log").count() == 1


def test_loads_files_with_mixed_column_types(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        later_trips=[make_later_trip(passenger_count=2)],
        trip_requests=[request(1)],
    )
    type_overrides = {
        "passenger_count": pa.float64(),
        "vendorid": pa.int32(),
        PICKUP: pa.string(),
    }
    add_file(
        data_dir,
        "later_trips",
        cast_columns(read_first_file(data_dir, "later_trips"), **type_overrides),
    )
    add_file(
        data_dir,
        "trip_requests",
        cast_columns(
            read_first_file(data_dir, "trip_requests"), vendor_id=pa.float64()
        ),
    )
    loaded_df = ingest.load_trip_files(spark, data_dir, str(tmp_path))
    assert (
        values(loaded_df, "passenger_count", "vendorid", PICKUP)
        == [(2.0, 1, at("2024-02-15 10:00"))] * 2
    )
    assert values(Inputs(spark, data_dir).table("trip_requests"), "vendor_id") == [1, 1]


def test_footers_are_read_on_executors_unless_filesystem_requires_hadoop(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, trips=[make_trip()])
    add_file(
        data_dir,
        "trips",
        cast_columns(read_first_file(data_dir, "trips"), vendorid=pa.float64()),
        "50% #1?.parquet",
    )
    hadoop_reader = footers._through_hadoop
    driver_reads = []
    monkeypatch.setattr(
        footers,
        "_through_hadoop",
        lambda *args: driver_reads.extend(args[1]) or hadoop_reader(*args),
    )
    assert (
        values(Inputs(spark, data_dir).trips(), "vendorid") == [1, 1]
        and not driver_reads
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mixed.link./in", tmp_path.as_uri()
    )
    assert (
        values(Inputs(spark, "viewfs://mixed/in").trips(), "vendorid") == [1, 1]
        and len(driver_reads) == 2
    )


def test_overwritten_file_is_read_with_new_schema(spark, tmp_path):
    rows = read_first_file(write_tables(tmp_path / "in", trips=[make_trip()]), "trips")
    for arrow_table in (rows, cast_columns(rows, vendorid=pa.string())):
        pq.write_table(arrow_table, tmp_path / "trips.parquet")
        assert values(Inputs(spark, str(tmp_path)).trips(), "vendorid") == [1]


def test_mixed_schema_read_preserves_partition_columns(spark, tmp_path):
    rows = read_first_file(write_tables(tmp_path / "in", trips=[make_trip()]), "trips")
    for month, arrow_table in (
        ("2024-01", rows),
        ("2024-02", cast_columns(rows, vendorid=pa.int64())),
    ):
        (tmp_path / f"by_month/file_month={month}").mkdir(parents=True)
        pq.write_table(
            arrow_table, tmp_path / f"by_month/file_month={month}/trips.parquet"
        )
    trips_df = read_trips(spark, f"{tmp_path}/by_month", "file_month")
    assert sorted(values(trips_df, "file_month")) == ["2024-01", "2024-02"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_tz_aware_and_int96_timestamp_reads_ignore_session_time_zone(
    spark, tmp_path, zone
):
    pickups = [
        "2024-01-01 00:30:00.000001",
        "2024-03-10 02:30",
        "2024-11-03 05:30",
        "2024-11-03 06:30",
        None,
    ]
    data_dir = write_tables(tmp_path, trips=[make_trip(pickup) for pickup in pickups])
    rows = read_first_file(data_dir, "trips")
    add_file(
        data_dir, "trips", rows, "int96.parquet", use_deprecated_int96_timestamps=True
    )
    add_file(
        data_dir,
        "trips",
        cast_columns(rows, **{PICKUP: pa.timestamp("us", "UTC")}),
        "zoned.parquet",
    )
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(values(Inputs(session, data_dir).trips(), PICKUP), key=str) == sorted(
        map(at, pickups * 3), key=str
    )
    assert (
        values(
            cleaning.clean_trips(session, data_dir), "pickup_hour", "trip_duration_min"
        )
        == [(0, 10.0)] * 3
    )


def test_empty_directory_reads_as_empty_table(spark, tmp_path):
    (tmp_path / "trip_requests.parquet").mkdir()
    assert (
        Inputs(spark, str(tmp_path))
        .table("trip_requests")
        .select("message_id")
        .collect()
        == []
    )
