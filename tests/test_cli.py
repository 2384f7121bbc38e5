import json

import pytest

from cabcast import cli
from tests.comparing import values
from tests.records import make_later_trip, make_trip, write_tables


@pytest.fixture(autouse=True)
def running_session(spark):
    return spark


def test_train_then_predict(small_dir, tmp_path, capsys):
    model_args = ["--model-dir", f"{tmp_path}/models"]
    cli.main(
        [
            "train",
            f"{small_dir}/trips.parquet",
            "--report-dir",
            str(tmp_path),
            "--sample-size",
            "2000",
            *model_args,
        ]
    )
    assert json.loads(capsys.readouterr().out) == json.loads(
        (tmp_path / "run_summary.json").read_text()
    )

    cli.main(
        [
            "predict",
            "--request",
            '{"pickup_datetime": "2024-02-06 17:00", "trip_distance": 25}',
            *model_args,
        ]
    )
    assert "Long trip" in capsys.readouterr().out

    cli.main(
        [
            "predict",
            "--request",
            '{"pickup_datetime": "at dawn", "vendor_id": "2"}',
            "--features",
            *model_args,
        ]
    )
    assert "at dawn" in capsys.readouterr().out.partition("Set aside")[2]


def test_runs_job_by_name(spark, small_dir, tmp_path):
    cli.main(["run", "hourly_long_trip_rate", small_dir, "--save", f"{tmp_path}/rates"])
    assert spark.read.parquet(f"{tmp_path}/rates").count() == 24


def test_passes_options_to_job(spark, small_dir, tmp_path):
    cli.main(
        [
            "run",
            "exact_sample",
            small_dir,
            "--sample-size",
            "7",
            "--seed",
            "0",
            "--save",
            f"{tmp_path}/sample",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/sample").count() == 7


def test_loads_monthly_files_with_different_schemas(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", trips=[make_trip()], later_trips=[make_later_trip()] * 2
    )
    narrow_path = f"{data_dir}/trips.parquet"
    wide_path = f"{data_dir}/later_trips.parquet"

    def load_and_get_months(*args):
        cli.main(["load", *args, "--output-dir", str(tmp_path)])
        return sorted(values(spark.read.parquet(f"{tmp_path}/raw_trips"), "file_month"))

    assert load_and_get_months(f"2025-01={narrow_path}", f"2025-02={wide_path}") == [
        "2025-01",
        "2025-02",
        "2025-02",
    ]
    assert load_and_get_months(f"2025-02={narrow_path}") == [
        "2025-01",
        "2025-02",
        "2025-02",
    ]
    assert load_and_get_months(f"2025-02={narrow_path}", "--force", "2025-02") == [
        "2025-01",
        "2025-02",
    ]
    for invalid_args in (
        [f"2025-2={narrow_path}"],
        [f"2025-03={narrow_path}", f"2025-03={wide_path}"],
    ):
        with pytest.raises(SystemExit):
            load_and_get_months(*invalid_args)


def test_rejects_unsupported_job_option(small_dir):
    with pytest.raises(SystemExit, match="force"):
        cli.main(["run", "clean_trips", small_dir, "--force", "2024-01"])


def test_lists_all_jobs_with_descriptions(capsys):
    cli.main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        {"clean_trips", "stream_dispatch_board"}
        <= listed_jobs.keys()
        == cli.find_jobs().keys()
    )
