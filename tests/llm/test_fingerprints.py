import random
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cabcast.llm.fingerprints import (
    RESYNC_CHARS,
    PrefixHashes,
    base_powers,
    fingerprint_texts,
    probe_spans,
)
from cabcast.llm.neighbours import with_next_text
from tests.comparing import get_initial_plan, table, values
from tests.llm.corpora import (
    conflicting_columns_preserved,
    make_line,
    with_conflicting_columns,
)

TEXTS = st.text("ab\0\U0010ffff", max_size=12)
PROBES_SCHEMA = "text string, other_text string, probes array<struct<start: int, other_start: int, length: int>>"


@given(TEXTS, TEXTS, st.data())
def test_span_equality_and_extensions_match_string_comparison(text, other_text, data):
    hashes = PrefixHashes(text, base_powers(len(text)))
    other_hashes = PrefixHashes(other_text, base_powers(40))
    start = data.draw(st.integers(0, len(text)))
    other_start = data.draw(st.integers(0, len(other_text)))
    expected_right = len(commonprefix([text[start:], other_text[other_start:]]))
    expected_left = len(
        commonprefix([text[:start][::-1], other_text[:other_start][::-1]])
    )
    assert hashes.extension_right(start, other_hashes, other_start) == expected_right
    assert hashes.extension_left(start, other_hashes, other_start) == expected_left
    for length in range(min(len(text) - start, len(other_text) - other_start) + 1):
        assert hashes.spans_equal(start, other_hashes, other_start, length) == (
            length <= expected_right
        )
    assert (hashes.fingerprint() == other_hashes.fingerprint()) == (text == other_text)


def test_similarity_is_fraction_covered_by_common_prefix_and_suffix(spark):
    long_text = make_line(random.Random(9), 200_000)
    cases = [
        ("abcdefgh", "abcdefXY", (6, 0, 0.75)),
        ("ab🙂cd", "abécd", (2, 2, 0.8)),
        ("aaaa", "aa", (2, 0, 0.5)),
        *[("same", "same", (4, 0, 1.0))] * 2,
        (None, "", (0, 0, 1.0)),
        ("text", None, (0, 0, 0.0)),
        (
            long_text,
            f"{long_text[:1000]}#{long_text[1001:]}",
            (1000, len(long_text) - 1001, (len(long_text) - 1) / len(long_text)),
        ),
    ]
    pairs_df = table(spark, "text string, other string", [case[:2] for case in cases])
    result = fingerprint_texts(
        with_conflicting_columns(pairs_df, "fingerprint"), ["other"]
    ).collect()
    assert [tuple(row.other_match)[1:] for row in result] == [case[2] for case in cases]
    for row in result:
        assert (row.fingerprint == row.other_match.fingerprint) == (
            (row.text or "") == (row.other or "")
        )
    assert conflicting_columns_preserved(result) and result[5].fingerprint == "0" * 24


def test_similarity_includes_matching_spans_between_differences(spark):
    rng = random.Random(10)
    line_a, line_b, line_c = (make_line(rng, 100) for _ in range(3))
    cases = [
        (f"<{line_a}>", f"[{line_a}]", len(line_a)),
        (
            f"<{line_a}#{line_b}{line_c}>",
            f"[[{line_a}{line_b}{'🙂' * 5000}{line_c}]",
            len(line_a + line_b + line_c),
        ),
        (
            f"<{line_a[:40]}{line_b}{line_c}>",
            f"[{line_b}{line_c}{line_a[:40]}]",
            len(line_b + line_c),
        ),
        (f"<{'a' * 50_000}>", f"[{'a' * 40_000}]", 40_000),
        (f"<{line_a}>", f"[{line_a.upper()}]", 0),
    ]
    result_df = fingerprint_texts(
        table(spark, "text string, other string", [case[:2] for case in cases]),
        ["other"],
    )
    expected = [
        matched_chars / max(len(text), len(other))
        for text, other, matched_chars in cases
    ]
    assert [row.other_match.likeness for row in result_df.collect()] == expected


def reference_similarity(text, other):
    """Compute similarity by brute-force string comparison, taking the shortest skip after each mismatch."""
    max_length = max(len(text), len(other))
    matched_chars = 0
    for _ in range(2):
        prefix_len = len(commonprefix([text, other]))
        matched_chars, text, other = (
            matched_chars + prefix_len,
            text[prefix_len:][::-1],
            other[prefix_len:][::-1],
        )
    while skips := [
        (start + other.find(text[start : start + RESYNC_CHARS]), start)
        for start in range(len(text) - RESYNC_CHARS + 1)
        if text[start : start + RESYNC_CHARS] in other
    ]:
        total_skip, text_skip = min(skips)
        prefix_len = len(
            commonprefix([text[text_skip:], other[total_skip - text_skip :]])
        )
        matched_chars, text, other = (
            matched_chars + prefix_len,
            text[text_skip + prefix_len :],
            other[total_skip - text_skip + prefix_len :],
        )
    return matched_chars / max_length if max_length else 1.0


def test_similarity_matches_reference(spark):
    rng = random.Random(29)
    fragments = ["".join(rng.choices("ab🙂", k=rng.randint(1, 25))) for _ in range(8)]
    cases = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(2))
        for _ in range(400)
    ]
    result_df = fingerprint_texts(
        table(spark, "text string, other string", cases), ["other"]
    )
    assert values(result_df, "other_match.likeness") == [
        reference_similarity(*case) for case in cases
    ]


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [5],
        [-(2**63), -1, 2**62, 2**62 + 1, 2**63 - 1],
        [*range(0, 3000, 3), 0, 0, 999],
    ],
)
def test_adds_next_document_text_with_wraparound(spark, ids):
    rows = sorted((doc_id, f"{index} 🙂") for index, doc_id in enumerate(ids))
    corpus_df = with_conflicting_columns(
        table(spark, "doc_id bigint, text string", [*rows[::-1], (None, None)]), "next"
    )
    result_df = with_next_text(corpus_df)
    actual = result_df.orderBy("doc_id", "text").collect()
    assert [row.next for row in actual] == [
        None,
        *(text for _, text in rows[1:] + rows[:1]),
    ]
    assert (
        conflicting_columns_preserved(actual)
        and get_initial_plan(result_df).count("Exchange") == 1
        and "lambda" not in get_initial_plan(result_df)
    )


def test_probes_return_results_only_for_in_bounds_offsets(spark):
    probes = [
        (2, 3, 3),
        (2, 3, 4),
        (0, 0, 0),
        (5, 0, 9),
        (7, 0, 1),
        (-1, 0, 1),
        (None, 0, 1),
        None,
    ]
    pairs_df = table(
        spark, PROBES_SCHEMA, [("xabcdy", "zzabcdw", probes), (None, "a", None)]
    )
    expected = [
        (True, 1, 3),
        (False, 1, 3),
        (True, 0, 0),
        (False, 0, 0),
        None,
        None,
        None,
        None,
    ]
    assert values(probe_spans(pairs_df), "answers") == [expected, []]


def test_empty_input_returns_no_rows(spark):
    assert (
        fingerprint_texts(probe_spans(table(spark, PROBES_SCHEMA, []))).collect() == []
    )
