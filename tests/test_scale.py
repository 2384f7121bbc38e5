"""Scalability and fault tolerance tests: efficient query plans, data skew handling, and safe task retries."""

import re
from fractions import Fraction

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cabcast.operators import lookup, rules, sampling
from cabcast.operators.keyed import with_keys, without_keys
from cabcast.operators.parallel import spread
from cabcast.operators.running import number_rows
from cabcast.plans import cleaning, operations, profile, scoring
from cabcast.sources.outputs import overwrite_table
from tests.comparing import assert_same_rows, get_executed_plan, values

STEPS = [
    rules.AuditStep("01_key", "Require a key.", "key > 0"),
    rules.AuditStep("02_even", "Require an even id.", "id % 2 = 0"),
]


@pytest.fixture
def lopsided(spark):
    """60,000 skewed rows: a third share the hot key 0, and the rest have unique keys."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def compute_max_task_share(df):
    """Return the largest fraction of the hot key's rows produced by a single task."""
    row_counts = values(
        df.withColumn("task", F.spark_partition_id())
        .filter("key = 0")
        .groupBy("task")
        .count(),
        "count",
    )
    return max(row_counts) / sum(row_counts)


def inject_task_failures(df):
    """Return the rows unchanged, making each task fail its first attempt after emitting all of its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this failure is made up for the test")

    return df.coalesce(2).mapInArrow(fail_first_attempt, df.schema)


def with_read_counter(df):
    """Return the rows unchanged, along with an accumulator that counts the rows read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.coalesce(2).mapInArrow(count_rows, df.schema), rows_read


@pytest.mark.parametrize(
    "job",
    [
        cleaning.clean_trips,
        scoring.request_features,
        scoring.score_requests,
        scoring.score_later_trips,
        scoring.explain_predictions,
        operations.trip_weather,
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, small_dir, job):
    assert not re.search(r"\bExchange", get_executed_plan(job(spark, small_dir)))


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = get_executed_plan(profile.hourly_long_trip_rate(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert "tip_amount" not in plan and "vendorid" not in plan
    assert (
        "GreaterThanOrEqual(trip_distance,0.1)" in plan
        and "LessThan(tpep_pickup_datetime" in plan
    )


@pytest.mark.usefixtures("full_shuffles")
def test_join_distributes_hot_key_across_tasks(spark, lopsided, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 0)
    even_keys_df, odd_keys_df = (
        spark.range(start, 60_000, 2).toDF("key") for start in (0, 1)
    )
    for filtered_df in (
        with_keys(lopsided, even_keys_df, ["key"]),
        without_keys(lopsided, odd_keys_df, ["key"]),
    ):
        assert_same_rows(filtered_df, lopsided.filter("key % 2 = 0"))
        assert compute_max_task_share(filtered_df) < 0.55


@pytest.mark.usefixtures("full_shuffles")
def test_large_anti_join_avoids_shuffling_unmatched_rows(spark, lopsided, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 0)
    unmatched_df = without_keys(
        lopsided, spark.range(0, 60_000, 20), ["id"]
    ).withColumn("task", F.spark_partition_id())
    assert (
        unmatched_df.count() == 57_000
        and unmatched_df.filter("task != id div 7500").count() < 100
    )


@pytest.mark.parametrize("words", [1, 1000])
def test_large_key_set_matches_nulls_and_mixed_types_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 0)
    monkeypatch.setattr("cabcast.operators.keyed.BITMAP_WORDS", words)
    df = spark.range(900).selectExpr("id", "nullif(id % 300, 0) AS key")
    keys_df = spark.range(200).selectExpr("int(nullif(id % 100, 0)) AS key")
    assert_same_rows(with_keys(df, keys_df, ["key"]), df.filter("id % 300 < 100"))
    assert_same_rows(without_keys(df, keys_df, ["key"]), df.filter("id % 300 >= 100"))


@pytest.mark.usefixtures("full_shuffles")
def test_row_numbering_distributes_hot_key_across_tasks(lopsided):
    assert compute_max_task_share(number_rows(lopsided, ["key"], "id", "number")) < 0.4


@pytest.mark.usefixtures("full_shuffles")
def test_random_key_assignment_distributes_duplicates_across_tasks(
    lopsided, monkeypatch
):
    monkeypatch.setattr(sampling, "COPIES_PER_RUN", 500)
    assert (
        compute_max_task_share(
            sampling.with_random_keys(lopsided.select("key"), "test", 1)
        )
        < 0.4
    )


@pytest.mark.parametrize(
    ("fewest", "most", "tasks"), [(600, 2000, 1), (500, 2000, 2), (600, 90, 12)]
)
def test_spread_repartitions_by_row_count(spark, fewest, most, tasks):
    df = spark.range(1000, numPartitions=1)
    assert spread(df, fewest, most).rdd.getNumPartitions() == tasks


def test_audited_write_scans_input_once(lopsided, tmp_path):
    df, rows_read = with_read_counter(lopsided)
    counts_df = rules.write_valid_rows(
        df, STEPS, lambda valid_df: overwrite_table(valid_df, str(tmp_path))
    )
    assert values(counts_df) == [[60_000, 40_000, 20_000]] and rows_read.value == 60_000


def test_audited_write_does_not_double_count_retried_tasks(spark, lopsided, tmp_path):
    counts_df = rules.write_valid_rows(
        lopsided,
        STEPS,
        lambda valid_df: overwrite_table(inject_task_failures(valid_df), str(tmp_path)),
    )
    assert values(counts_df) == values(rules.count_remaining_rows(lopsided, STEPS))
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), lopsided.filter(rules.passes_all(STEPS))
    )


@pytest.mark.parametrize(("column", "scans"), [("id", 2), ("key", 3)])
def test_split_finds_cutoff_without_extra_scan(lopsided, column, scans):
    df, rows_read = with_read_counter(lopsided.selectExpr(column, "0 AS label"))
    assignments = values(
        sampling.stratified_split(df, "label", Fraction(1, 5), seed=1), "split"
    )
    assert assignments.count("test") == 12_000 and rows_read.value == scans * 60_000


def test_split_is_deterministic_under_task_retries(lopsided, tmp_path):
    def split(df):
        return sampling.stratified_split(df, "label", Fraction(1, 5), seed=1)

    labeled_df = lopsided.selectExpr("key", "int(key % 10 = 1) AS label")
    assert_same_rows(
        overwrite_table(
            inject_task_failures(split(inject_task_failures(labeled_df))), str(tmp_path)
        ),
        split(labeled_df),
    )
