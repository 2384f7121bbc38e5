import math
import random
from collections import Counter
from fractions import Fraction
from itertools import islice

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from cabcast.llm import mixing
from cabcast.llm.mixing import (
    earliest_deadline_first,
    sort_by_stream_position,
    mix_sources,
    build_mixed_stream,
    compute_tempered_weights,
)
from tests.comparing import table, values
from tests.llm.corpora import conflicting_columns_preserved, with_conflicting_columns

SCHEMA = "doc_id bigint, source string, text string"


def make_corpus(spark, source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return table(
        spark,
        SCHEMA,
        [(doc_id, source, "four") for doc_id, source in enumerate(sources)],
    )


def compute_max_lag(schedule, weights):
    block_counts, max_lag = Counter(), 0
    for num_slots, source in enumerate(schedule, 1):
        block_counts[source] += 1
        slots_per_weight = Fraction(num_slots) / sum(weights.values())
        max_lag = max(
            max_lag,
            *(
                abs(block_counts[name] - slots_per_weight * weight)
                for name, weight in weights.items()
            ),
        )
    return max_lag


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=6))
def test_schedule_is_periodic_with_lag_below_one_block(weights):
    period = sum(weights)
    schedule = [
        source for source, _ in islice(earliest_deadline_first(weights), 2 * period)
    ]
    assert compute_max_lag(schedule, dict(enumerate(weights))) < 1
    assert schedule[:period] == schedule[period:]


def test_stream_follows_weights_until_source_is_exhausted_regardless_of_partitioning(
    spark,
):
    corpus_df = make_corpus(spark, {"books": 90, "code": 200, "web": 1000})
    weights = {"books": 0.3, "code": 0.2, "web": 0.5}
    mixed_rows = (
        mix_sources(corpus_df, weights, block_documents=3).orderBy("position").collect()
    )
    stream = [row for row in mixed_rows if row.selected]
    assert sorted(row.doc_id for row in mixed_rows) == list(range(1290))
    assert Counter(row.source for row in stream) == {
        "books": 90,
        "code": 60,
        "web": 150,
    }
    assert [row.position for row in stream] == list(range(300))
    assert all(
        row.release <= row.slot < row.deadline
        and row.target_weight == weights[row.source]
        for row in stream
    )
    assert (
        compute_max_lag(
            [row.source for row in stream[::3]], {"books": 3, "code": 2, "web": 5}
        )
        < 1
    )

    repartitioned_stream_df = sort_by_stream_position(
        mix_sources(corpus_df.repartition(5), weights, block_documents=3)
    )
    assert repartitioned_stream_df.columns == corpus_df.columns and values(
        repartitioned_stream_df, "doc_id"
    ) == [row.doc_id for row in stream]
    assert (
        build_mixed_stream(corpus_df, weights, block_documents=3).collect()
        == repartitioned_stream_df.collect()
    )


def test_small_source_is_upsampled_up_to_max_epochs(spark):
    mixed_df = mix_sources(
        make_corpus(spark, {"rare": 5, "web": 100}),
        {"rare": 1, "web": 2},
        block_documents=1,
        max_epochs=3,
    )
    selected_counts = Counter(values(mixed_df.filter("selected"), "source", "epoch"))
    assert selected_counts == {
        ("rare", 0): 5,
        ("rare", 1): 5,
        ("rare", 2): 5,
        ("web", 0): 30,
    }
    assert mixed_df.filter("NOT selected").count() == 70


def test_tempering_downweights_large_source_and_keeps_small_source_in_full(spark):
    assert compute_tempered_weights(
        make_corpus(spark, {"web": 90, None: 10})
    ) == pytest.approx({"web": 75, None: 10})


def test_low_weight_source_keeps_its_target_weight_and_is_selected(spark):
    corpus_df = spark.range(120_001).selectExpr(
        "id AS doc_id", "if(id = 0, 'rare', 'web') AS source"
    )
    mixed_df = mix_sources(corpus_df, {"rare": 1, "web": 120_000}, block_documents=1)
    counts = values(
        mixed_df.filter("selected").groupBy("target_weight").count(),
        "target_weight",
        "count",
    )
    assert sorted(counts) == [(1 / 120_001, 1), (120_000 / 120_001, 120_000)]


def test_tempered_mix_of_skewed_corpus_keeps_small_sources_in_full(spark):
    source_expr = "CASE WHEN id < 1 THEN 'one' WHEN id < 6 THEN 'five' WHEN id < 205 THEN 'few' ELSE 'web' END"
    corpus_df = spark.range(170_000).selectExpr(
        "id AS doc_id", f"{source_expr} AS source", "'four' AS text"
    )
    small_sources_df = corpus_pipeline.mix(spark, corpus_df, "").filter(
        "source != 'web'"
    )
    assert Counter(values(small_sources_df, "source")) == {
        "one": 1,
        "five": 5,
        "few": 199,
    }


@pytest.mark.parametrize("seed", range(3))
def test_range_partitioned_schedule_matches_sequential_scheduler(spark, seed):
    rng = random.Random(seed)
    weights = {name: rng.random() ** 4 for name in "abcdefghijkl"} | {"m": 1e-30}
    mixed_df = mix_sources(
        make_corpus(spark, dict.fromkeys(weights, 150)), weights, block_documents=1
    )
    stream = mixed_df.filter("selected").orderBy("slot").collect()
    exact_weights = {name: Fraction(str(weight)) for name, weight in weights.items()}
    strides = {
        name: sum(exact_weights.values()) / weight
        for name, weight in exact_weights.items()
    }
    block_counts = Counter()
    for slot, row in enumerate(stream):
        next_blocks = [
            (
                math.ceil((block_counts[name] + 1) * stride),
                name,
                math.floor(block_counts[name] * stride),
            )
            for name, stride in strides.items()
        ]
        assert (row.deadline, row.source, row.release) == min(
            block for block in next_blocks if block[2] <= slot
        )
        assert (row.slot, row.block) == (slot, block_counts[row.source])
        block_counts[row.source] += 1
    assert max(block_counts.values()) == 150


@pytest.mark.usefixtures("full_shuffles")
def test_skewed_source_is_ranked_across_multiple_partitions(spark):
    mixed_df = mix_sources(
        spark.range(8000).selectExpr("id AS doc_id", "'web' AS source"), {"web": 1}
    )
    assert (
        max(
            values(
                mixed_df.filter("selected").groupBy(F.spark_partition_id()).count(),
                "count",
            )
        )
        < 2500
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "web", None),
        (1, "web", ""),
        (1, "web", ""),
        (2, None, "x" * 10**6),
        (3, "other", "text"),
    ]
    corpus_df = with_conflicting_columns(table(spark, SCHEMA, rows), "position")
    mixed_rows = (
        mix_sources(corpus_df, {"web": 3, None: 1, "absent": 5}, block_documents=1)
        .orderBy("position")
        .collect()
    )
    expected = [("other", None), ("web", 0), ("web", 1), ("web", 2), (None, 3)]
    assert [(row.source, row.position) for row in mixed_rows] == expected
    assert conflicting_columns_preserved(mixed_rows) and compute_tempered_weights(
        corpus_df
    ).keys() == {"web", None, "other"}
    stream = build_mixed_stream(
        corpus_df, {"web": 3, None: 1}, block_documents=1
    ).collect()
    assert [row.doc_id for row in stream] == [
        row.doc_id for row in mixed_rows[1:]
    ] and conflicting_columns_preserved(stream)


def test_raises_when_source_count_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="at most 2 sources"):
        compute_tempered_weights(make_corpus(spark, dict.fromkeys("abc", 1)))


def test_empty_input_returns_no_rows(spark):
    empty_df = make_corpus(spark, {})
    assert mix_sources(empty_df, compute_tempered_weights(empty_df)).collect() == []
