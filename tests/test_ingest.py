"""Tests for ingestion idempotency, failure recovery, forced reloads and out-of-order batches."""

import random

import pytest

from cabcast.operators import lookup
from cabcast.plans import ingest, ingest_sql, inputs_sql, scoring, scoring_sql
from cabcast.plans.inputs import Inputs
from cabcast.sources.literals import literal_table
from cabcast.sources.tables import SCHEMAS
from cabcast.trips.uploads import CorrectedTrips, parse_uploads
from tests.awkward import make_edge_case_tables, model_terms
from tests.comparing import assert_same_rows, run_sql, values
from tests.records import (
    append_input_file,
    make_later_trip,
    make_trip,
    make_upload,
    write_tables,
)
from tests.stopping import InjectedFailure, stop_before_commit


def uploads(spark, *rows):
    return parse_uploads(literal_table(spark, rows, SCHEMAS["trip_uploads"]))


def split_into_thirds(rows):
    rows = random.Random(1).sample(rows, len(rows))
    return [rows[start::3] for start in range(3)]


def test_loaded_months_are_skipped_unless_forced(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", trips=[make_trip()], later_trips=[make_later_trip()]
    )

    def load(*force):
        loaded_df = ingest.load_trip_files(spark, data_dir, str(tmp_path), force)
        assert_same_rows(spark.read.parquet(f"{tmp_path}/raw_trips"), loaded_df)
        return dict(loaded_df.groupBy("file_month").count().collect())

    assert load() == load() == load("2024-01") == {"2024-01": 1, "2024-02": 1}
    append_input_file(data_dir, "trips", [make_trip()])
    append_input_file(
        data_dir, "later_trips", [make_later_trip(), make_later_trip("2024-03-01")]
    )
    assert load() == {"2024-01": 1, "2024-02": 1, "2024-03": 1}
    assert load("2024-02") == {"2024-01": 1, "2024-02": 2, "2024-03": 1}
    assert len(list(tmp_path.glob("raw_trips/file_month=*"))) == 3


def test_forced_reload_clears_partition_when_source_is_empty(spark, tmp_path):
    before_dir = write_tables(
        tmp_path / "before", trips=[make_trip()], later_trips=[make_later_trip()]
    )
    for job in (ingest.load_trip_files, ingest.monthly_backfill):
        job(spark, before_dir, str(tmp_path))
        result = job(
            spark, write_tables(tmp_path / "after"), str(tmp_path), force=["2024-01"]
        )
        assert values(result, "file_month") == ["2024-02"]
        assert sorted(values(job(spark, before_dir, str(tmp_path)), "file_month")) == [
            "2024-01",
            "2024-02",
        ]


def test_interrupted_backfill_reprocesses_only_uncommitted_months(
    spark, small_dir, tmp_path
):
    with stop_before_commit("monthly_audits", after=2), pytest.raises(InjectedFailure):
        ingest.monthly_backfill(spark, small_dir, str(tmp_path))
    initial_files = set(tmp_path.glob("monthly_trips/*/*.parquet"))
    for _ in range(2):
        result = ingest.monthly_backfill(spark, small_dir, str(tmp_path))
        assert_same_rows(result, run_sql(small_dir, ingest_sql.MONTHLY_CLEAN_COUNTS))

    expected = run_sql(small_dir, inputs_sql.ALL_CLEAN_TRIPS)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/monthly_trips").select(expected.column_names),
        expected,
    )
    assert {file.parent.name for file in initial_files if not file.exists()} == {
        "file_month=2024-03"
    }
    assert spark.read.parquet(f"{tmp_path}/monthly_audits").count() == 4 * 12


def test_forced_backfill_overwrites_only_target_partition_even_without_clean_rows(
    spark, tmp_path
):
    before_dir = write_tables(
        tmp_path / "before", trips=[make_trip()], later_trips=[make_later_trip()]
    )
    after_dir = write_tables(
        tmp_path / "after",
        trips=[make_trip()] * 5,
        later_trips=[make_later_trip(seconds=1)] * 2,
    )
    ingest.monthly_backfill(spark, before_dir, str(tmp_path))
    result = ingest.monthly_backfill(spark, after_dir, str(tmp_path), force=["2024-02"])
    assert sorted(values(result, "file_month", "raw_rows", "clean_rows")) == [
        ("2024-01", 1, 1),
        ("2024-02", 2, 0),
    ]


def test_stale_upload_does_not_restore_deleted_trip(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", trips=[make_trip(vendorid=None)] * 2)
    target = CorrectedTrips(f"{tmp_path}/trips", Inputs(spark, data_dir).trips())
    target.merge(
        uploads(spark, make_upload(1, "2024-02-07", vendorid=None, fare_amount=-10))
    )
    target.merge(uploads(spark, make_upload(2, "2024-02-06", vendorid=None)))
    assert target.read().count() == 0
    target.merge(uploads(spark, make_upload(3, "2024-02-07", vendorid=None)))
    assert values(target.read(), "upload_id") == [3]


def test_merge_writes_only_latest_uploads_and_compares_ids_numerically(
    spark, small_dir, tmp_path
):
    target = CorrectedTrips(str(tmp_path), Inputs(spark, small_dir).trips())
    initial_files = set(tmp_path.rglob("*.parquet"))
    target.merge(uploads(spark, make_upload(9), make_upload(10)))
    (new_file,) = set(tmp_path.rglob("*.parquet")) ^ initial_files
    assert values(spark.read.parquet(str(new_file)), "upload_id") == [10]


def test_upload_merge_is_order_independent_idempotent_and_recoverable(
    spark, awkward_dir, tmp_path
):
    target = CorrectedTrips(f"{tmp_path}/corrected", Inputs(spark, awkward_dir).trips())
    first, second, third = (
        uploads(spark, *rows)
        for rows in split_into_thirds(make_edge_case_tables()["trip_uploads"])
    )
    target.merge(first)
    with stop_before_commit("corrected"), pytest.raises(InjectedFailure):
        target.merge(second)
    for batch_df in (third, second, first, uploads(spark)):
        target.merge(batch_df)
    assert_same_rows(target.read(), run_sql(awkward_dir, ingest_sql.CORRECTED_TRIPS))


def test_upload_jobs_match_reference_sql_above_broadcast_threshold(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 0)
    assert_same_rows(
        ingest.merge_trip_uploads(spark, awkward_dir),
        run_sql(awkward_dir, ingest_sql.CORRECTED_TRIPS),
    )
    assert_same_rows(
        ingest.upload_effects(spark, awkward_dir),
        run_sql(awkward_dir, ingest_sql.UPLOAD_EFFECTS),
    )


def test_invalid_uploads_are_quarantined_with_raw_text(spark, tmp_path):
    rows = [
        make_upload(1),
        make_upload(2, dropoff="soon"),
        make_upload(2, dropoff="soon"),
        make_upload(3, pickup=None),
    ]
    data_dir = write_tables(tmp_path / "in", trip_uploads=rows)
    ingest.parse_trip_uploads(spark, data_dir, str(tmp_path))
    assert values(
        ingest.merge_trip_uploads(spark, data_dir, str(tmp_path)), "upload_id"
    ) == [1]
    unreadable_df = spark.read.parquet(f"{tmp_path}/unreadable_uploads")
    unusable_df = spark.read.parquet(f"{tmp_path}/unusable_uploads")
    assert values(unreadable_df, "upload_id", "dropoff_text") == [(2, "soon")]
    assert sorted(values(unusable_df, "upload_id")) == [2, 3]


def test_prediction_upsert_is_order_independent_idempotent_and_recoverable(
    spark, awkward_dir, tmp_path
):
    first_dir, second_dir, third_dir = (
        write_tables(
            tmp_path / f"in{index}", trip_requests=rows, model_terms=model_terms()
        )
        for index, rows in enumerate(
            split_into_thirds(make_edge_case_tables()["trip_requests"])
        )
    )
    scoring.upsert_predictions(spark, first_dir, str(tmp_path), deliveries=1)
    with stop_before_commit("predictions", after=1), pytest.raises(InjectedFailure):
        scoring.upsert_predictions(spark, second_dir, str(tmp_path), deliveries=3)
    for data_dir in (third_dir, second_dir, first_dir):
        result = scoring.upsert_predictions(
            spark, data_dir, str(tmp_path), deliveries=1
        )
    assert_same_rows(result, run_sql(awkward_dir, scoring_sql.CURRENT_PREDICTIONS))
