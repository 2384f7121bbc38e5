"""Test that monthly tables are written incrementally, so no task buffers its entire input."""

import time

import pytest

from cabcast.plans import ingest
from cabcast.plans.inputs import Inputs
from tests.records import make_later_trip, write_tables

MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def untuned_writers(spark):
    """Use Spark's default writer setting, which sorts each task's rows by partition before writing."""
    original_value = spark.conf.get(MAX_FILE_WRITERS_CONF)
    spark.conf.set(MAX_FILE_WRITERS_CONF, "0")
    yield
    spark.conf.set(MAX_FILE_WRITERS_CONF, original_value)


@pytest.mark.usefixtures("untuned_writers")
@pytest.mark.parametrize("job", [ingest.monthly_backfill, ingest.load_trip_files])
def test_task_starts_writing_before_input_is_exhausted(
    spark, tmp_path, monkeypatch, job
):
    def detect_early_write(batches):
        yield from batches
        for _ in range(50):
            if any(output_dir.glob("*/.spark-staging-*/**/*.parquet")):
                early_writes.add(1)
                return
            time.sleep(0.1)

    data_dir = write_tables(tmp_path / "in", later_trips=[make_later_trip()] * 25_000)
    output_dir = tmp_path / "out"
    schema = Inputs(spark, data_dir).later_trips().schema
    early_writes = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        Inputs,
        "all_trips",
        lambda self: self.later_trips().mapInArrow(detect_early_write, schema),
    )
    job(spark, data_dir, str(output_dir))
    assert early_writes.value == 1 and spark.conf.get(MAX_FILE_WRITERS_CONF) == "0"
