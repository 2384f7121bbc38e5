"""Tests that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from cabcast import cli
from cabcast.plans import cleaning_sql, inputs_sql
from cabcast.plans.inputs import Inputs
from cabcast.streaming import refresh, requests, requests_sql, trips, trips_sql
from cabcast.streaming.runner import Pace
from cabcast.trips.features import cast_ids_to_string
from tests.awkward import make_edge_case_tables, model_terms, make_clean_trips
from tests.brute_force import ExactModel
from tests.comparing import assert_same_rows, run_sql, values
from tests.records import (
    append_input_file,
    make_later_trip,
    make_outcome,
    request,
    write_tables,
)
from tests.stopping import stop_after_commit, stop_before_commit

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
STREAMING_TABLES = ("trips", "later_trips", "trip_requests", "request_outcomes")


@pytest.mark.parametrize(
    ("job", "sql", "stopped_table"),
    [
        (trips.stream_clean_trips, inputs_sql.CLEAN_LATER_TRIPS, None),
        (
            trips.stream_cleaning_audit,
            trips_sql.MONTHLY_CLEANING_AUDIT,
            "cleaning_audit",
        ),
        (
            trips.stream_long_trip_rate,
            trips_sql.SLIDING_LONG_TRIP_RATE,
            "long_trip_rate",
        ),
        (trips.stream_model_monitor, trips_sql.DAILY_MODEL_HEALTH, "model_monitor"),
        (requests.stream_score_requests, requests_sql.PREDICTION_LOG, None),
        (requests.stream_dispatch_board, requests_sql.DISPATCH_BOARD, "dispatch_board"),
        (
            requests.stream_request_outcomes,
            requests_sql.REQUEST_VERDICTS,
            "request_verdicts",
        ),
    ],
    ids=["clean", "audit", "rate", "monitor", "scores", "board", "verdicts"],
)
def test_stream_matches_batch_with_out_of_order_input_restarts_and_failures(
    spark, tmp_path, job, sql, stopped_table
):
    tables = make_edge_case_tables()
    rng = random.Random(4)
    shuffled_tables = {
        name: rng.sample(tables[name], len(tables[name])) for name in STREAMING_TABLES
    }
    data_dir = write_tables(
        tmp_path / "in",
        **tables | {name: rows[0::3] for name, rows in shuffled_tables.items()},
    )
    job(spark, data_dir, str(tmp_path), ONE_FILE_PER_BATCH)
    for name, rows in shuffled_tables.items():
        append_input_file(data_dir, name, rows[1::3])
        append_input_file(data_dir, name, rows[2::3])
    for inject_failure in (
        (stop_before_commit, stop_after_commit) if stopped_table else ()
    ):
        with inject_failure(stopped_table), pytest.raises(StreamingQueryException):
            job(spark, data_dir, str(tmp_path), ONE_FILE_PER_BATCH)
    assert_same_rows(
        job(spark, data_dir, str(tmp_path), ONE_FILE_PER_BATCH), run_sql(data_dir, sql)
    )
    assert not spark.streams.active


def test_rejected_rows_are_quarantined_exactly_once(spark, awkward_dir, tmp_path):
    for _ in range(2):
        trips.stream_clean_trips(spark, awkward_dir, str(tmp_path))
        scored_df = requests.stream_score_requests(spark, awkward_dir, str(tmp_path))
    failures_sql = cleaning_sql.first_failures(inputs_sql.RAW_LATER_TRIPS)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejected_trip_log").select(
            "file_month", "failed_step"
        ),
        run_sql(
            awkward_dir,
            f"SELECT file_month, failed_step FROM ({failures_sql}) WHERE failed_step IS NOT NULL",
        ),
    )
    malformed_df = spark.read.parquet(f"{tmp_path}/unreadable_request_log")
    assert_same_rows(
        malformed_df.select("message_id").union(scored_df.select("message_id")),
        run_sql(awkward_dir, "SELECT message_id FROM trip_requests"),
    )


def test_dispatch_board_applies_amendments_and_ignores_stale_messages(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", model_terms=model_terms())

    def ingest_and_get_board(message):
        append_input_file(data_dir, "trip_requests", [message])
        return values(
            requests.stream_dispatch_board(spark, data_dir, str(tmp_path)),
            "pu_location_id",
            "requests",
        )

    assert ingest_and_get_board(request(1, 7, "2024-02-01 08:00")) == [(100, 1)]
    assert ingest_and_get_board(
        request(2, 7, "2024-02-01 09:00", "2024-03-05 10:00", pu_location_id=None)
    ) == [(None, 1)]
    assert ingest_and_get_board(
        request(3, 7, "2024-02-01 08:30", pu_location_id=5)
    ) == [(None, 1)]


@pytest.mark.parametrize(
    ("job", "sql", "name"),
    [
        (requests.stream_dispatch_board, requests_sql.DISPATCH_BOARD, "dispatch_board"),
        (
            requests.stream_request_outcomes,
            requests_sql.REQUEST_VERDICTS,
            "request_verdicts",
        ),
    ],
    ids=["board", "verdicts"],
)
def test_stream_writes_incrementally_and_resumes_after_compaction(
    spark, tmp_path, job, sql, name
):
    hashed_ids = [i * 0x9E3779B97F4A7C15 % 2**64 - 2**63 for i in range(200)]
    initial_requests = [
        request(i, request_id, pu_location_id=i)
        for i, request_id in enumerate(hashed_ids)
    ]
    data_dir = write_tables(
        tmp_path / "in", model_terms=model_terms(), trip_requests=initial_requests
    )
    for i in (1, 2):
        append_input_file(data_dir, "trip_requests", [request(1000 + i, hashed_ids[i])])
    job(spark, data_dir, str(tmp_path), ONE_FILE_PER_BATCH)
    cli.main(["compact", name, str(tmp_path), f"{tmp_path}/compacted"])
    (tmp_path / name).rename(tmp_path / "before")
    (tmp_path / "compacted").rename(tmp_path / name)
    append_input_file(data_dir, "trip_requests", [request(1003, hashed_ids[3])])
    assert_same_rows(
        job(spark, data_dir, str(tmp_path), ONE_FILE_PER_BATCH), run_sql(data_dir, sql)
    )
    rows_per_batch = dict(
        spark.read.parquet(f"{tmp_path}/{name}").groupBy("delivery").count().collect()
    )
    assert rows_per_batch.keys() == {1, 2, 3} and rows_per_batch[3] <= 2


def test_verdict_is_updated_as_requests_and_outcomes_arrive(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", model_terms=model_terms())

    def ingest_and_get_verdicts(table_name, row):
        append_input_file(data_dir, table_name, [row])
        return values(
            requests.stream_request_outcomes(spark, data_dir, str(tmp_path)), "verdict"
        )

    assert ingest_and_get_verdicts(
        "request_outcomes", make_outcome(7, seconds=2000)
    ) == ["unrequested"]
    assert ingest_and_get_verdicts(
        "trip_requests", request(1, 7, trip_distance=0.5)
    ) == ["wrong"]
    assert ingest_and_get_verdicts(
        "trip_requests", request(2, 7, trip_distance=30.0)
    ) == ["right"]
    assert ingest_and_get_verdicts(
        "request_outcomes", make_outcome(7, "2024-03-01", seconds=None)
    ) == ["unusable"]


def test_processing_time_trigger_keeps_ingesting_new_files(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    deadline = time.monotonic() + 120
    trigger = Pace("200 milliseconds")
    original_conf = spark.conf.getAll
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            trips.stream_cleaning_audit, spark, data_dir, str(tmp_path), trigger
        )
        for month in ("2024-02", "2024-03"):
            append_input_file(data_dir, "later_trips", [make_later_trip(f"{month}-01")])
            partition_dir = tmp_path / f"cleaning_audit/file_month={month}"
            while (
                not partition_dir.exists()
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        trigger.stop.set()
        assert future.result().count() == 24
    assert future.result().sparkSession is spark and spark.conf.getAll == original_conf


def test_model_refresh_retrains_on_sliding_window_and_resumes_after_failure(
    spark, tmp_path
):
    rng = random.Random(9)
    january, february, march = (
        make_clean_trips(rng, f"2024-0{month}", 100 * (month + 2))
        for month in (1, 2, 3)
    )
    data_dir = write_tables(tmp_path / "in", trips=january, later_trips=february)

    def run_refresh():
        return refresh.stream_model_refresh(
            spark, data_dir, str(tmp_path), ONE_FILE_PER_BATCH, window_months=2
        )

    with stop_before_commit("refresh_history", after=1), pytest.raises(
        StreamingQueryException
    ):
        run_refresh()
    append_input_file(data_dir, "later_trips", [make_later_trip(seconds=1)])
    run_refresh()
    append_input_file(data_dir, "later_trips", march)
    history_df = run_refresh().orderBy("model_version")
    assert values(
        history_df,
        "model_version",
        "first_month",
        "last_month",
        "new_trips",
        "train_rows",
    ) == [
        (0, "2024-01", "2024-01", 300, 300),
        (1, "2024-01", "2024-02", 400, 700),
        (3, "2024-02", "2024-03", 500, 900),
    ]

    all_trips = run_sql(data_dir, inputs_sql.ALL_CLEAN_TRIPS).to_pandas()
    previous_model, refreshed_model = (
        ExactModel(all_trips[all_trips.file_month != excluded_month])
        for excluded_month in ("2024-03", "2024-01")
    )
    expected_aucs = [
        model.report(all_trips[all_trips.file_month == "2024-03"])["roc_auc"]
        for model in (previous_model, refreshed_model)
    ]
    assert values(history_df, "roc_auc_before", "roc_auc_after")[-1] == pytest.approx(
        expected_aucs, abs=1e-4
    )
    model_store = refresh.ModelRefresher(spark, str(tmp_path)).models
    assert model_store.names() == {"current", "version_0", "version_1", "version_3"}
    scored_trips = cast_ids_to_string(
        model_store.load().score(Inputs(spark, data_dir).clean_later_trips())
    ).toPandas()
    np.testing.assert_allclose(
        scored_trips.score, refreshed_model.scores(scored_trips), atol=1e-5
    )
