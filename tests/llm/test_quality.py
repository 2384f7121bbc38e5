import random
import re
import string
import zlib

import numpy as np
import pytest
from xxhash import xxh32_intdigest

from cabcast.llm.jobs import quality_scores
from cabcast.llm.labelled import sample_labelled_documents
from cabcast.llm.quality import (
    AttentionModel,
    Bags,
    fit_quality,
    extract_passage_features,
    score_quality,
)
from tests.comparing import table, values
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    make_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
# Synthetic spam, roughly one passage long.
SPAM_TEXT = "$$$ WIN 100% NOW!!! " * 25


@pytest.fixture(scope="module")
def model(spark):
    """Train a quality model on a corpus where every other document contains a spam passage."""
    rng = random.Random(14)
    texts = [
        f"{make_text(rng, rng.randint(1, 30))} {SPAM_TEXT * (n % 2)}{make_text(rng, rng.randint(1, 30))}"
        for n in range(160)
    ]
    corpus_df = with_conflicting_columns(
        documents(spark, [*texts, (200, None), (201, ""), (None, SPAM_TEXT)])
    )
    labels = [
        *((n, 1 - n % 2) for n in range(160)),
        (0, 1),
        (200, 0),
        (201, None),
        (None, 1),
        (999, 0),
    ]
    return fit_quality(
        corpus_df, with_conflicting_columns(table(spark, LABELS_SCHEMA, labels), "text")
    )


def reference_features(text):
    """Yield each passage's feature vector by brute force. A word belongs to the passage in which it starts."""

    def sqrt_frequencies(items, categories):
        return [
            (items.count(category) / max(len(items), 1)) ** 0.5
            for category in categories
        ]

    data = text.encode()
    char_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        " ",
        "\n",
        *string.punctuation,
    ]
    matches = list(re.finditer(rb"\S+", data.lower()))
    n_passages = max(1, -(-len(data) // 512))
    for passage in range(n_passages):
        offsets = range(
            passage * len(data) // n_passages, (passage + 1) * len(data) // n_passages
        )
        word_indices = [i for i, word in enumerate(matches) if word.start() in offsets]
        words = [matches[i][0] for i in word_indices]
        byte_classes = [
            next((chars for chars in char_classes if chr(data[offset]) in chars), None)
            for offset in offsets
        ]
        yield [
            *sqrt_frequencies(byte_classes, [None, *char_classes]),
            *sqrt_frequencies([min(len(word), 16) for word in words], range(1, 17)),
            *sqrt_frequencies(
                [xxh32_intdigest(word) % 128 for word in words], range(128)
            ),
            *sqrt_frequencies(
                [i > 0 and matches[i - 1][0] == matches[i][0] for i in word_indices],
                [True],
            ),
            *sqrt_frequencies(
                [word in words[:i] for i, word in enumerate(words)], [True]
            ),
            len(offsets) / 512,
        ]


def test_scores_match_reference_gated_attention(spark):
    np_rng = np.random.default_rng(37)
    rng = random.Random(37)
    initial_weights = AttentionModel.initial(np_rng).weights
    weights = {
        name: np_rng.normal(0, 0.3, weight.shape)
        for name, weight in initial_weights.items()
    }
    fragments = [
        "ba",
        "Ba",
        "é🙂",
        "7",
        "$",
        "\x00",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "long" * 5,
    ]
    texts = [
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(900))) for _ in range(40)),
    ]
    for text, row in zip(
        texts,
        score_quality(documents(spark, texts), AttentionModel(weights)).collect(),
        strict=True,
    ):
        encoded = [
            np.tanh(np.dot(features, weights["encode"]) + weights["shift"])
            for features in reference_features(text)
        ]
        gated = [
            np.tanh(passage @ weights["value"])
            / (1 + np.exp(-passage @ weights["gate"]))
            for passage in encoded
        ]
        attention = np.exp(np.dot(gated, weights["attend"]))
        logit = (
            np.average(encoded, axis=0, weights=attention) @ weights["score"]
            + weights["bias"][0]
        )
        assert row.score == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-6)
        assert (row.n_passages, row.key_passage) == (len(encoded), attention.argmax())


def test_gradients_match_finite_differences():
    np_rng = np.random.default_rng(15)
    rng = random.Random(15)
    initial_weights = AttentionModel.initial(np_rng).weights
    model = AttentionModel(
        {
            name: np_rng.normal(0, 0.5, weight.shape)
            for name, weight in initial_weights.items()
        }
    )
    bags = Bags.of(
        [
            extract_passage_features(text)
            for text in (make_text(rng, 20), "", make_text(rng, 8) + SPAM_TEXT)
        ]
    )
    labels = np.array([1, 0, 0])
    sample_weights = np.array([0.5, 0.2, 0.3])

    def loss(name, delta):
        probability, _ = AttentionModel(
            model.weights | {name: model.weights[name] + delta}
        ).predict(bags)
        return -sample_weights @ np.log(np.where(labels, probability, 1 - probability))

    for name, gradient in model.gradients(bags, labels, sample_weights).items():
        step = np_rng.normal(0, 1e-6, gradient.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


def test_attention_detects_spam_passage_at_end_of_long_document(spark, model):
    clean_text = make_text(random.Random(16), 200)
    clean_row, spam_row = (
        score_quality(
            documents(spark, [clean_text, f"{clean_text} {SPAM_TEXT}"]), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert clean_row.score > 0.9 and spam_row.score < 0.1
    assert spam_row.n_passages > 25 and spam_row.key_passage == spam_row.n_passages - 1


def test_handles_edge_case_rows(spark, model):
    long_text = make_text(random.Random(17), 20_000)
    rows = [
        (1, None),
        (2, ""),
        (3, SPAM_TEXT),
        (3, SPAM_TEXT),
        (4, long_text),
        (None, SPAM_TEXT),
        (5, "🙂" * 500),
    ]
    scored = score_quality(
        with_conflicting_columns(documents(spark, rows), "score"), model
    ).collect()
    scores = [row.score for row in scored]
    assert all(0 <= score <= 1 for score in scores) and conflicting_columns_preserved(
        scored
    )
    assert (
        scores[0] == scores[1] and scores[2] == scores[3] == scores[5] < 0.5 < scores[4]
    )
    assert [row.n_passages for row in scored[:5]] == [
        1,
        1,
        1,
        1,
        -(-len(long_text) // 512),
    ]


def test_handles_empty_input(spark):
    untrained_model = fit_quality(documents(spark, []), table(spark, LABELS_SCHEMA, []))
    assert values(
        score_quality(documents(spark, ["text"]), untrained_model), "score"
    ) == [0.5]
    assert score_quality(documents(spark, []), untrained_model).collect() == []


def test_sample_respects_limits_and_reweights_to_class_counts(spark):
    corpus_df = documents(spark, ["x" * (10 if n % 4 else 100) for n in range(100)])
    labels_df = table(spark, LABELS_SCHEMA, [(n, int(n % 4 > 0)) for n in range(80)])
    sample_df = sample_labelled_documents(
        corpus_df, labels_df, "quality", per_class=12, class_chars=500
    )
    assert (
        sorted(values(sample_df, "label", "weight")) == [(0, 4.0)] * 5 + [(1, 5.0)] * 12
    )


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    labels = values(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id", "quality"
    )
    flipped_labels = [
        (n, 1 - label if zlib.crc32(str(n).encode()) % 3 == 1 else label)
        for n, label in labels
    ]
    table(spark, LABELS_SCHEMA, flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.read.parquet(f"{small_dir}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores_before, scores_after = (
        sorted(quality_scores(spark, data_dir).collect())
        for data_dir in (small_dir, str(tmp_path))
    )
    assert scores_before == scores_after and flipped_labels != labels


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    scored_df = quality_scores(spark, medium_dir).join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    outcomes = values(scored_df.filter("held_out"), "quality", "predicted")
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for actual, predicted in outcomes
                    if actual == label
                ]
            )
            > 0.9
        )
