"""Every key and password here is made up for the tests, and opens nothing."""

import hashlib
import random
import string
import tracemalloc
import uuid
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cabcast.llm import token_features
from cabcast.llm.crf import TokenSequence, ChainModel
from cabcast.llm.jobs import secret_report
from cabcast.llm.secret_scan import (
    fit_tagger,
    find_pattern_spans,
    redact_secrets,
    scan_secrets,
    generate_training_examples,
)
from cabcast.llm.token_features import Tokens
from tests.comparing import table, values
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    make_line,
    make_text,
    with_conflicting_columns,
)

ALPHANUMERIC = string.ascii_letters + string.digits
FRAGMENTS = [
    "Token",
    "API_key",
    "apikey",
    "passwd",
    "ſecret",
    ": ",
    *"= \"'é🙂",
    "AKIA",
    "Z9" * 3,
    "a1" * 8,
]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(31)
    corpus_df = documents(
        spark,
        [
            *(make_text(rng) for _ in range(300)),
            (300, None),
            (300, ""),
            (None, "token=12345678"),
        ],
    )
    return fit_tagger(
        generate_training_examples(
            with_conflicting_columns(corpus_df, "secrets", "seed")
        )
    )


def random_alphanumeric(rng, length):
    return "".join(rng.choices(ALPHANUMERIC, k=length))


def collect_detected_secrets(spark, tagger, texts):
    rows = scan_secrets(documents(spark, texts), tagger).collect()
    return [[row.text[start:end] for _, start, end in row.secrets] for row in rows]


def reference_spans(text):
    """Yield pattern spans by brute force, without regexes: try each start offset and resume after each match."""

    def skip_chars(pos, chars, max_chars=len(text)):
        return pos + min(len(text[pos:]) - len(text[pos:].lstrip(chars)), max_chars)

    def match_assignment(pos):
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[pos:].encode().lower().startswith(name.encode()):
                operator_pos = skip_chars(skip_chars(pos + len(name), "\"'", 1), " ")
                start = skip_chars(skip_chars(operator_pos + 1, " "), "\"'", 1)
                return (
                    (start, skip_chars(start, ALPHANUMERIC + "+/_.=-"))
                    if skip_chars(operator_pos, ":=", 1) > operator_pos
                    else (0, 0)
                )
        return 0, 0

    matchers = {
        ("assign", 8): match_assignment,
        ("access", 16): lambda offset: (
            offset,
            (
                skip_chars(offset, ALPHANUMERIC[26:])
                if text.startswith("AKIA", offset)
                else offset
            ),
        ),
        ("hex", 32): lambda offset: (offset, skip_chars(offset, "0123456789abcdef")),
    }
    for (kind, min_length), matcher in matchers.items():
        pos = 0
        while pos < len(text):
            start, end = matcher(pos)
            pos = end if end > start else pos + 1
            if end - start >= min_length:
                yield kind, start, end


def score_all_taggings(model, sequence):
    """Score, by brute force, every tag sequence that assigns the outside tag to all break tokens."""
    emission_scores = model.emissions[sequence.features].sum(axis=0)
    return {
        tags: sum(emission_scores[range(len(tags)), tags])
        + sum(model.transitions[transition] for transition in pairwise((0, *tags)))
        for tags in product(
            *([0] if is_break else range(3) for is_break in sequence.is_break)
        )
    }


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_scan(text):
    for candidate in (text, f"token={text}", f"Secret' = \"{text}"):
        assert find_pattern_spans(candidate) == list(reference_spans(candidate))


@pytest.mark.parametrize("tokens", range(1, 9))
def test_viterbi_and_gradient_match_brute_force(tokens):
    rng = np.random.default_rng(tokens)
    for _ in range(5):
        model = ChainModel.of(rng.normal(0, 1.5, (9, 3)))
        sequence = TokenSequence(
            rng.integers(0, 6, (2, tokens)),
            np.append(rng.random(tokens - 1) < 0.15, True),
        )
        scores = score_all_taggings(model, sequence)
        blocks = (
            TokenSequence(
                sequence.features[:, start : start + 3],
                sequence.is_break[start : start + 3],
            )
            for start in range(0, tokens, 3)
        )
        assert scores[tuple(model.viterbi(blocks))] == max(scores.values())

        observed_tags = list(scores)[rng.integers(len(scores))]
        expected_gradient = np.zeros((9, 3))
        log_normalizer = np.logaddexp.reduce(list(scores.values()))
        for tags, score in scores.items():
            weight_indices = np.vstack(
                [sequence.features, 6 + np.array((0, *tags[:-1]))]
            )
            np.add.at(
                expected_gradient,
                (weight_indices, tags),
                np.exp(score - log_normalizer) - (tags == observed_tags),
            )
        np.testing.assert_allclose(
            model.gradient(sequence, np.array(observed_tags)),
            expected_gradient,
            atol=1e-7,
        )


def test_features_are_independent_of_batching_and_chunk_size(monkeypatch):
    text = f'Ça va?\n  db_Password="x9Y-z"\t{make_line(random.Random(32), 40)} 🙂🙂'
    token_info = Tokens([text]).described()
    token_texts = [
        text[start - 4 : end - 4]
        for start, end in zip(token_info.starts[4:17], token_info.ends[4:17])
    ]
    assert token_texts == [
        "Ça",
        "va",
        "?",
        "\n",
        "db",
        "_",
        "Password",
        "=",
        '"',
        "x9Y",
        "-",
        "z",
        '"',
    ]
    vocabulary = np.unique(token_info.words)[::2]
    (unchunked,) = Tokens([text]).chain(vocabulary)
    monkeypatch.setattr(token_features, "_CHARS_AT_ONCE", 1)
    batched_features = np.hstack(
        [block.features for block in Tokens(["a = 1", text, "{}"]).chain(vocabulary, 7)]
    )
    np.testing.assert_array_equal(
        batched_features[:, 11:-10], unchunked.features[:, 4:-4]
    )


@pytest.mark.parametrize("piece_chars", [1, 7, 100])
def test_spans_are_independent_of_chunk_size(tagger, monkeypatch, piece_chars):
    rng = random.Random(37)
    texts = [
        "",
        *(
            f'{make_line(rng)}\r\n{{"鍵":1,"auth":"{random_alphanumeric(rng, 20)}-{random_alphanumeric(rng, 20)}"}}'
            for _ in range(20)
        ),
        " ",
    ]
    unchunked_spans = tagger.spans(texts)
    monkeypatch.setattr(token_features, "_CHARS_AT_ONCE", piece_chars)
    assert (
        tagger.spans(texts) == unchunked_spans and sum(map(len, unchunked_spans)) >= 18
    )


@pytest.mark.parametrize(
    "repeated", ["a\n", "{}", "文字"], ids=["short lines", "symbols", "no blanks"]
)
def test_peak_memory_per_additional_character_is_bounded(tagger, monkeypatch, repeated):
    def measure_peak_bytes(n_chars):
        text = repeated * (n_chars // 2)
        tracemalloc.start()
        try:
            tagger.spans([text])
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(token_features, "_CHARS_AT_ONCE", 10_000)
    assert measure_peak_bytes(600_000) - measure_peak_bytes(200_000) < 12 * 400_000


def test_tagger_generalizes_to_unseen_formats_and_contexts(spark, tagger):
    rng = random.Random(33)
    cases = []
    for _ in range(50):
        cases += [
            ("{}", f"acmekey_{random_alphanumeric(rng, 44)}"),
            ("curl -H 'X-Session: {}' next", random_alphanumeric(rng, 26)),
            ("SMTP_PASS={}", random_alphanumeric(rng, 11) + "7"),
            ("my passphrase is {} so", f"Walrus{rng.randrange(100, 999)}"),
        ]
    texts = [
        f"{make_text(rng)} {template.format(secret)} {make_line(rng)}"
        for template, secret in cases
    ]
    assert (
        np.mean(
            [
                detected == [secret]
                for detected, (_, secret) in zip(
                    collect_detected_secrets(spark, tagger, texts), cases
                )
            ]
        )
        >= 0.9
    )


def test_no_false_positives_on_prose_or_secret_like_strings(spark, tagger):
    rng = random.Random(34)
    non_secrets = [
        "4111111111111111",
        "jo.9@mail.example.com",
        "AbstractBeanFactory",
        "10.0.0.1",
        "the password is wrong",
    ]
    non_secrets += [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(20)]
    assert not any(
        collect_detected_secrets(
            spark,
            tagger,
            [f"{make_text(rng)} {value} {make_text(rng)}" for value in non_secrets * 8],
        )
    )


def test_tagger_learns_from_labelled_spans(spark):
    rng = random.Random(35)
    rows = [
        (f"pin {rng.randrange(1000, 9999)} room {rng.randrange(1000, 9999)}", [(4, 8)])
        for _ in range(200)
    ]
    examples_df = table(
        spark,
        "text string, secrets array<struct<start: int, end: int>>",
        [*rows, (None, None)],
    )
    assert collect_detected_secrets(
        spark, fit_tagger(examples_df), ["pin 2468 room 1357"]
    ) == [["2468"]]
    assert collect_detected_secrets(
        spark, fit_tagger(examples_df.limit(0)), ["pin 2468 room 1357"]
    ) == [[]]


def test_handles_edge_case_rows(spark, tagger):
    rng = random.Random(36)
    key = random_alphanumeric(rng, 40)
    long_text = make_line(rng, 200_000)
    cases = [
        ((1, None), None),
        ((2, ""), ""),
        ((3, " " * 300_000), " " * 300_000),
        *[((4, f"🙂 token={'a1' * 16}"), "🙂 token=#")] * 2,
        ((None, key), "#"),
        ((5, f"{long_text} {key}\n{long_text}"), f"{long_text} #\n{long_text}"),
    ]
    corpus_df = with_conflicting_columns(
        documents(spark, [row for row, _ in cases]), "secrets"
    )
    result = redact_secrets(scan_secrets(corpus_df, tagger), "#").collect()
    assert [row.text for row in result] == [
        expected_text for _, expected_text in cases
    ] and conflicting_columns_preserved(result)
    assert result[0].secrets == [] and list(map(tuple, result[3].secrets)) == [
        ("assign", 8, 40),
        ("hex", 8, 40),
    ]


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert secret_report(spark, str(tmp_path)).collect() == []


def test_report_includes_all_pattern_spans_and_few_tagger_spans(spark, small_dir):
    texts = dict(
        values(spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text")
    )
    report = secret_report(spark, small_dir).collect()
    for row in report:
        matches = find_pattern_spans(texts[row.doc_id], whole_matches=True)
        spans = [
            ":".join(map(str, span)) for span in sorted(matches, key=lambda s: s[1])
        ]
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("tagged")
        ] == spans
    assert (
        len(report) == len(texts) and sum("tagged" in row.spans for row in report) <= 2
    )


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    text = f'🙂 Token = "{"a1" * 16}" secret=short AKIA{"Z9" * 6}'
    documents(spark, [text]).write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = secret_report(spark, str(tmp_path)).collect()
    expected_spans = "assign:2:43,hex:11:43,access:58:74"
    assert row[1:5] == (1, 1, 1, hashlib.sha256(expected_spans.encode()).hexdigest())
    assert [
        span for span in row.spans.split(",") if not span.startswith("tagged")
    ] == expected_spans.split(",")
