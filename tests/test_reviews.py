import json
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from cabcast.model.linear import ModelStore
from cabcast.plans import ingest_sql, inputs_sql, profile
from cabcast.plans.inputs import Inputs
from cabcast.plans.reviews import rerun_after_corrections, split_leakage_review
from cabcast.plans.run import train_on
from cabcast.trips.features import FEATURES
from cabcast.trips.uploads import upsert_uploads, parse_uploads
from tests.brute_force import ExactModel
from tests.comparing import assert_same_rows, run_sql, values
from tests.records import make_trip, make_upload, write_tables


def read_all_parquet_files(directory):
    with duckdb.connect() as connection:
        return connection.read_parquet(
            list(map(str, Path(directory).rglob("*.parquet")))
        ).to_arrow_table()


def test_upsert_replaces_all_matching_rows_and_inserts_new_trips_without_cleaning(
    spark, tmp_path
):
    trips = [
        make_trip(vendorid=None),
        make_trip(vendorid=None, fare_amount=-1),
        make_trip(vendorid=2),
        make_trip("2009-01-01"),
    ]
    uploads = [
        make_upload(9, vendorid=None, fare_amount=9),
        make_upload(10, vendorid=None, fare_amount=0),
    ]
    uploads += [
        make_upload(1, vendorid=2, dropoff="soon"),
        make_upload(2, pickup="2009-01-01 00:00", fare_amount=2),
    ]
    uploads += [make_upload(3, vendorid=3, fare_amount=3)] * 2
    inputs = Inputs(spark, write_tables(tmp_path, trips=trips, trip_uploads=uploads))
    corrected_df = upsert_uploads(
        inputs.trips(), parse_uploads(inputs.table("trip_uploads"))
    )
    assert sorted(values(corrected_df, "fare_amount")) == [0, 2, 3, 10]


def test_rerun_matches_fresh_run_and_leaves_no_stale_files(spark, medium_dir, tmp_path):
    original, corrected = rerun_after_corrections(
        spark, medium_dir, f"{tmp_path}/twice"
    ).collect()
    for row, sql in (
        (original, inputs_sql.CLEAN_TRIPS),
        (corrected, ingest_sql.CORRECTED_TRIPS),
    ):
        expected = run_sql(medium_dir, sql)
        assert (row.clean_rows, row.long_trips) == (
            expected.num_rows,
            sum(expected["long_trip"].to_pylist()),
        )
        assert (row.test_rows, row.train_rows + row.test_rows) == (
            -(-row.clean_rows // 5),
            row.clean_rows,
        )
        assert row.roc_auc > 0.85 and row.recall > 0.6
    assert (original.run, corrected.run) == (
        "original",
        "corrected",
    ) and original.raw_rows < corrected.raw_rows
    assert_same_rows(
        read_all_parquet_files(tmp_path / "twice/clean_trips"),
        expected.drop_columns("upload_id"),
    )

    inputs = Inputs(spark, medium_dir)
    summary = json.loads((tmp_path / "twice/reports/run_summary.json").read_text())
    raw_df = upsert_uploads(inputs.trips(), parse_uploads(inputs.table("trip_uploads")))
    train_on(
        raw_df,
        summary["dataset"]["source"],
        f"{tmp_path}/once/reports",
        f"{tmp_path}/once/models",
        sample_size=0,
    )
    assert summary == json.loads(
        (tmp_path / "once/reports/run_summary.json").read_text()
    )
    report_paths = (
        sorted(tmp_path.glob(f"{run}/reports/**/*.csv")) for run in ("twice", "once")
    )
    for rerun_path, fresh_path in zip(*report_paths, strict=True):
        pd.testing.assert_frame_equal(
            pd.read_csv(rerun_path), pd.read_csv(fresh_path), atol=1e-6
        )
    terms = read_all_parquet_files(tmp_path / "twice/models")
    assert (
        terms.num_rows - terms["coefficient"].null_count == corrected.model_inputs + 1
    )
    models = (
        ModelStore(spark, f"{tmp_path}/{run}/models", FEATURES).load()
        for run in ("twice", "once")
    )
    scores = [
        values(model.score(inputs.clean_later_trips()), "score") for model in models
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_leakage_review_matches_stratified_split_output(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    split_pdf = profile.stratified_split(spark, data_dir).toArrow().to_pandas()
    grouped = (split_pdf.split == "train").groupby(
        [split_pdf[name] for name in split_pdf.columns[:-1]], dropna=False
    )
    group_sizes = grouped.transform("size")
    is_test = split_pdf.split == "test"
    in_training = grouped.transform("any")
    model = ExactModel(split_pdf[~is_test])
    reports = {
        "": model.report(split_pdf[is_test]),
        "unleaked_": model.report(split_pdf[~in_training]),
    }
    expected = {
        "clean_rows": len(split_pdf),
        "repeated_rows": sum(group_sizes > 1),
        "test_rows": sum(is_test),
        "leaked_rows": sum(is_test & in_training),
        "expected_leaked_rows": sum(0.2 * (1 - 0.2 ** (group_sizes - 1))),
        **{
            prefix + name: report[name]
            for prefix, report in reports.items()
            for name in ("recall", "roc_auc")
        },
    }
    (review,) = split_leakage_review(spark, data_dir).collect()
    assert review.asDict() == pytest.approx(expected, abs=6e-5)
    assert (
        abs(review.leaked_rows - review.expected_leaked_rows)
        < 4 * review.expected_leaked_rows**0.5
    )
