from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pandas.util import hash_pandas_object
from pyspark.sql import functions as F

from cabcast.operators import sampling
from cabcast.operators.sampling import (
    exact_sample,
    stratified_split,
    allocate_train_counts,
)
from cabcast.plans import inputs_sql, profile
from tests.comparing import assert_same_rows, get_initial_plan, run_sql, table, values

SAMPLE_FRACTION = Fraction(1, 5)


@pytest.fixture
def rows(spark):
    """30,000 rows with no unique key: a third are duplicates of one row, and the rest are duplicate pairs."""
    return spark.range(30_000).selectExpr(
        "if(id < 10000, NULL, id div 2) AS x", "int(id >= 27000) AS label"
    )


@pytest.fixture(scope="module")
def clean_trips(large_dir):
    return run_sql(large_dir, inputs_sql.CLEAN_TRIPS).to_pandas()


def assert_drawn_from(sample, population):
    hashes = (
        hash_pandas_object(pdf[sample.columns], index=False)
        for pdf in (sample, population)
    )
    sample_counts, population_counts = (
        row_hashes.value_counts() for row_hashes in hashes
    )
    assert population_counts.sub(sample_counts, fill_value=0).min() >= 0


@pytest.mark.parametrize(
    ("size", "expected"),
    [(1, 1), (9000, 9000), (29_999, 29_999), (30_001, 30_000), (0, 30_000)],
)
def test_sample_returns_exact_size_without_replacement(rows, size, expected):
    sample_counts = Counter(values(exact_sample(rows, size, seed=1)))
    assert sample_counts.total() == expected
    assert sample_counts <= Counter(values(rows))


def test_duplicates_are_sampled_independently(rows):
    sample_counts = Counter(values(exact_sample(rows, 9000, seed=1), "x"))
    assert sample_counts.pop(None) == pytest.approx(3000, abs=200)
    pair_counts = Counter(sample_counts.values())
    assert (pair_counts[1], pair_counts[2]) == pytest.approx(
        (10_000 * 2 * 0.3 * 0.7, 10_000 * 0.3 * 0.3), abs=200
    )


def test_sample_depends_on_values_and_seed_not_order_or_partitioning(rows):
    sample_counts = Counter(values(exact_sample(rows, 5000, seed=1), "x"))
    repartitioned_df = rows.orderBy("label", ascending=False).repartition(3)
    assert (
        Counter(values(exact_sample(repartitioned_df, 5000, seed=1), "x"))
        == sample_counts
    )
    assert (
        Counter(values(exact_sample(rows, 5000, seed=1, columns=["x"])))
        == sample_counts
    )
    assert Counter(values(exact_sample(rows, 5000, seed=2), "x")) != sample_counts


@pytest.mark.parametrize(
    ("limit", "value"),
    [
        ("sampling.COPIES_PER_RUN", 700),
        ("sampling.MANY_COPIES", 1),
        ("sampling.SHORTLIST_SHARE", 0),
        ("lookup.BROADCAST_ROWS", 0),
    ],
)
def test_large_table_code_paths_select_same_rows(rows, monkeypatch, limit, value):
    sample_df = exact_sample(rows, 200, seed=1)
    split_df = stratified_split(rows, "label", SAMPLE_FRACTION, seed=1)
    monkeypatch.setattr(f"cabcast.operators.{limit}", value)
    assert_same_rows(exact_sample(rows, 200, seed=1), sample_df)
    assert_same_rows(
        stratified_split(rows.repartition(5), "label", SAMPLE_FRACTION, seed=1),
        split_df,
    )


def test_candidate_prefilter_misses_no_rows_regardless_of_duplicate_count(
    spark, monkeypatch
):
    df = spark.range(1_000_000).selectExpr("floor(sqrt(id)) AS x")
    sample_df = exact_sample(df, 400, seed=1)
    assert np.mean(values(sample_df)) == pytest.approx(666, abs=50)
    monkeypatch.setattr(sampling, "SHORTLIST_SHARE", 0)
    assert_same_rows(exact_sample(df, 400, seed=1), sample_df)


def test_random_keys_depend_on_null_position(spark):
    df = table(spark, "a int, b int", [(None, 1), (1, None)])
    assert len(set(values(sampling.with_random_keys(df, "test", 1), "_ticket"))) == 2


def test_split_has_exact_sizes_and_preserves_all_rows(rows):
    split_df = stratified_split(rows, "label", SAMPLE_FRACTION, seed=1)
    sizes = Counter(values(split_df, "label", "split"))
    assert sizes == {
        (0, "train"): 21_600,
        (0, "test"): 5400,
        (1, "train"): 2400,
        (1, "test"): 600,
    }
    assert_same_rows(split_df.drop("split"), rows)


@pytest.mark.parametrize(
    ("value", "most_numbered"), [("id", 0), ("if(id % 3 = 0, 0, id)", 100)]
)
def test_split_shuffles_only_small_fraction_of_rows(
    spark, monkeypatch, value, most_numbered
):
    materialized_counts = []
    monkeypatch.setattr(
        sampling, "materialize", lambda df: materialized_counts.append(df.count()) or df
    )
    split_df = stratified_split(
        spark.range(90_000).selectExpr(f"{value} AS x", "0 AS label"),
        "label",
        SAMPLE_FRACTION,
        seed=1,
    )
    assert sum(materialized_counts) <= most_numbered and (
        most_numbered or "Exchange" not in get_initial_plan(split_df)
    )
    test_values = values(split_df.where("split = 'test'"), "x")
    assert len(test_values) == 18_000 and test_values.count(0) == pytest.approx(
        6000 if most_numbered else 0, abs=300
    )


def test_duplicates_are_split_independently_when_every_row_is_duplicated(spark):
    split_df = stratified_split(
        spark.range(80_000).selectExpr("id div 4 AS x", "0 AS label"),
        "label",
        SAMPLE_FRACTION,
        seed=1,
    )
    assert len(set(values(split_df.where("split = 'test'"), "x"))) == pytest.approx(
        20_000 * (1 - 0.8**4), abs=300
    )


def test_low_volume_days_with_duplicates_keep_test_fraction_in_large_table(spark):
    df = spark.range(1_000_000).selectExpr("id % 20 AS day", "id AS trip")
    for num_copies, num_trips in {2: 60, 30: 3, 40: 3, 10_000: 3}.items():
        low_volume_df = spark.range(6 * num_trips * num_copies).selectExpr(
            f"{100 * num_copies} + id % 6", f"id % {6 * num_trips}"
        )
        df = df.union(low_volume_df)
    split_df = stratified_split(
        df.selectExpr("*", "int(trip % 7 = 0) AS label"),
        "label",
        SAMPLE_FRACTION,
        seed=42,
    )
    daily_df = (
        split_df.selectExpr("day", "int(split = 'test') AS tested")
        .groupBy("day")
        .agg({"tested": "avg", "*": "count"})
    )
    z_scores = [
        abs(fraction - 0.2) / np.sqrt(0.16 / size)
        for fraction, size in values(daily_df, "avg(tested)", "count(1)")
    ]
    assert len(z_scores) == 44 and max(z_scores) < 4


def test_split_breaks_random_key_ties_at_cutoff(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_TICKET", "7L")
    split_df = stratified_split(
        table(spark, "label int", zip([0] * 10 + [1] * 5)),
        "label",
        SAMPLE_FRACTION,
        seed=1,
    )
    assert Counter(values(split_df)) == {
        (0, "train"): 8,
        (0, "test"): 2,
        (1, "train"): 4,
        (1, "test"): 1,
    }


def test_split_stays_exact_with_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        sampling, "fingerprint", lambda *_: F.expr("if(x < 600, x div 3, x)")
    )
    df = spark.range(1000).selectExpr("id AS x", "int(id % 4 = 0) AS label")
    split_df = stratified_split(df, "label", SAMPLE_FRACTION, seed=1)
    sizes = Counter(values(split_df, "label", "split"))
    assert sizes == {
        (0, "train"): 600,
        (0, "test"): 150,
        (1, "train"): 200,
        (1, "test"): 50,
    }
    assert_same_rows(split_df.drop("split"), df)


@pytest.mark.parametrize(
    ("sizes", "places"),
    [
        ({0: 109_463, 1: 10_537}, {0: 87_570, 1: 8430}),
        ({1: 2, 0: 2}, {0: 2, 1: 1}),
        ({1: 7}, {1: 5}),
        ({}, {}),
    ],
)
def test_train_counts_are_allocated_by_largest_remainder(sizes, places):
    assert allocate_train_counts(sizes, SAMPLE_FRACTION) == places


@given(st.lists(st.integers(2, 10**15), min_size=1, max_size=5))
def test_train_counts_sum_to_total_and_stay_proportional(sizes):
    train_counts = allocate_train_counts(dict(enumerate(sizes)), SAMPLE_FRACTION)
    train_total = sum(sizes) * 4 // 5
    assert sum(train_counts.values()) == train_total
    assert all(
        abs(train_counts[label] - Fraction(train_total * size, sum(sizes))) < 1
        for label, size in enumerate(sizes)
    )


def test_rejects_single_row_stratum_and_negative_sample_size(spark):
    df = table(spark, "label int", zip([0, 0, 0, 1]))
    with pytest.raises(ValueError, match="exactly one row"):
        stratified_split(df, "label", SAMPLE_FRACTION, seed=1)
    with pytest.raises(ValueError, match="negative"):
        exact_sample(df, -1, seed=1)


def test_modeling_sample_is_representative_of_clean_trips(
    spark, large_dir, clean_trips
):
    sample = profile.exact_sample(spark, large_dir).toArrow().to_pandas()
    assert len(sample) == 120_000
    assert_drawn_from(sample, clean_trips)
    for column in ("long_trip", "pickup_hour", "pickup_dayofweek"):
        frequency_diffs = sample[column].value_counts(normalize=True) - clean_trips[
            column
        ].value_counts(normalize=True)
        assert frequency_diffs.abs().max() < 0.005

    hourly_rates = (
        profile.sampled_hourly_rate(spark, large_dir).orderBy("pickup_hour").toPandas()
    )
    labels_by_hour = sample.groupby("pickup_hour").long_trip
    np.testing.assert_array_equal(hourly_rates.sample_trips, labels_by_hour.size())
    np.testing.assert_allclose(hourly_rates.long_trip_rate, labels_by_hour.mean())
    np.testing.assert_allclose(hourly_rates.standard_error, labels_by_hour.sem(ddof=0))


def test_chart_points_are_representative_of_clean_trips(spark, large_dir, clean_trips):
    points = profile.distance_duration_points(spark, large_dir).toPandas()
    assert len(points) == 20_000
    assert_drawn_from(points, clean_trips)
    for column in ("trip_distance", "trip_duration_min"):
        for quantile in clean_trips[column].quantile(np.linspace(0, 1, 41)):
            assert (points[column] <= quantile).mean() == pytest.approx(
                (clean_trips[column] <= quantile).mean(), abs=0.015
            )


def test_split_assigns_about_one_fifth_of_each_day_to_test_set(
    spark, large_dir, clean_trips
):
    split_pdf = profile.stratified_split(spark, large_dir).toArrow().to_pandas()
    assert len(split_pdf) == len(clean_trips)
    assert_drawn_from(split_pdf.drop(columns="split"), clean_trips)
    is_test_by_day = (split_pdf.split == "test").groupby(
        split_pdf.tpep_pickup_datetime.dt.date
    )
    assert (
        (is_test_by_day.mean() - 0.2).abs() < 4 * np.sqrt(0.16 / is_test_by_day.size())
    ).all()
