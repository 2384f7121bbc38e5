import random
import tracemalloc
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cabcast.llm import line_dedup
from cabcast.llm.line_dedup import (
    find_aligned_blocks,
    find_first_occurrences,
    build_line_indexes,
    remove_aligned_lines,
)
from cabcast.llm.patience import IndexedSequence, find_aligned_runs
from tests.comparing import values
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    make_line,
    make_text,
    with_conflicting_columns,
)

RNG = random.Random(2)
LINES = {name: make_line(RNG) for name in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"} | {
    "s": "Short.",
    "_": "",
}


def text(line_names):
    return "\n".join(LINES[name] for name in line_names)


def reference_line_dedup(lines, earlier_docs):
    """Deduplicate ``lines`` by brute force, dropping runs that also occur in ``earlier_docs``.

    A run is dropped only if it has at least 30 characters or spans the whole document.
    """
    seen_runs = {
        tuple(doc[start:end])
        for doc in earlier_docs
        for start, end in combinations(range(len(doc) + 1), 2)
    }
    duplicate_indices = set()
    for start, end in combinations(range(len(lines) + 1), 2):
        if tuple(lines[start:end]) in seen_runs and (
            end - start == len(lines) or len("".join(lines[start:end])) >= 30
        ):
            duplicate_indices.update(range(start, end))
    return [line for index, line in enumerate(lines) if index not in duplicate_indices]


def patience_matches(old, new):
    runs = find_aligned_runs(IndexedSequence(old), IndexedSequence(new))
    return [
        (old_start + offset, new_start + offset)
        for old_start, new_start, length in runs
        for offset in range(length)
    ]


@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_alignment_pairs_equal_items_in_order(old, new):
    matches = patience_matches(old, new)
    assert all(old[old_index] == new[new_index] for old_index, new_index in matches)
    assert all(
        previous[0] < current[0] and previous[1] < current[1]
        for previous, current in pairwise(matches)
    )
    assert bool(matches) == bool(set(old) & set(new))
    assert patience_matches(old, old) == [(index, index) for index in range(len(old))]


def test_alignment_prefers_unique_anchors_over_longer_repeated_matches():
    assert patience_matches("xxxAB", "ABxxx") == [(3, 0), (4, 1)]
    assert patience_matches("ABCDE", "DABCE") == [(0, 1), (1, 2), (2, 3), (4, 4)]


def test_removes_aligned_lines_from_later_document(spark):
    cases = [
        ("ABCsD", "ABCsD"),
        ("ABCsD", ""),
        ("EBCF", "EF"),
        ("GA", "G"),
        ("HsI", "HsI"),
        ("JB_CK", "JK"),
        ("ALEM", "LM"),
        ("NOPQ", "NOPQ"),
        ("QNOP", ""),
        ("QT_NO_P_A", "T_"),
        ("RSR", "RSR"),
    ]
    result = (
        remove_aligned_lines(
            documents(spark, [text(original) for original, _ in cases])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [text(expected) for _, expected in cases]
    for row, (original, expected) in zip(result, cases):
        assert row.removed_chars == len(text(original)) - len(text(expected))
    assert [text("EBCF")[start:end] for start, end in result[2].removed_spans] == [
        text("BC_")
    ]


def test_aligned_blocks_report_source_and_ignore_surrounding_whitespace(spark):
    corpus_df = documents(
        spark, [text("AB"), text("CD"), f"{text('E')}\n  {text('A')}\r\n{text('BFD')}"]
    )
    assert sorted(
        values(find_aligned_blocks(corpus_df), "doc_id", "source_id", "start", "end")
    ) == [(2, 0, 1, 3), (2, 1, 4, 5)]


def test_keeps_only_first_occurrence_of_frequent_line_or_passage(spark):
    unique_lines = [make_line(RNG) for _ in range(120)]
    with_footer = [f"{line}\n{text('A')}" for line in unique_lines[:60]]
    with_passage = [f"{line}\n{text('BCDEF')}" for line in unique_lines[60:]]
    result_df = remove_aligned_lines(
        documents(spark, [*with_footer, *with_passage, *["Hi"] * 60])
    ).orderBy("doc_id")
    assert values(result_df, "text") == [
        with_footer[0],
        *unique_lines[1:60],
        with_passage[0],
        *unique_lines[61:],
        "Hi",
        *[""] * 59,
    ]


def test_removes_duplicate_block_regardless_of_document_frequency(spark):
    rng = random.Random(3)
    cases = [
        (unique_line, unique_line)
        for unique_line in (make_line(rng) for _ in range(3000))
    ]
    for name, doc_frequency in {"A": 20, "B": 21, "C": 1500}.items():
        for occurrence in range(doc_frequency):
            unique_line = make_line(rng)
            original = f"{unique_line}\n{text(name)}"
            cases.append((original, unique_line if occurrence else original))
    result_df = remove_aligned_lines(
        documents(spark, [original for original, _ in cases])
    ).orderBy("doc_id")
    assert values(result_df, "text") == [expected for _, expected in cases]


def test_finds_duplicate_block_whose_lines_first_occur_in_other_documents(spark):
    menu_lines = [f"Item {number}" for number in range(8)]
    partial_menus = [
        "\n".join([make_line(RNG), *pair]) for pair in pairwise(menu_lines)
    ]
    cases = [
        ("NOPQ", "NOPQ"),
        ("QNOP", ""),
        ("QNOP", ""),
        ("ABCD", "ABCD"),
        ("ED", "E"),
        ("DABC", ""),
    ]
    cases = [(text(original), text(expected)) for original, expected in cases] + [
        (original, original) for original in partial_menus
    ]
    cases += [
        ("\n".join([text("X"), *menu_lines]),) * 2,
        ("\n".join([text("Y"), *menu_lines]), text("Y")),
    ]
    result_df = remove_aligned_lines(
        documents(spark, [original for original, _ in cases])
    ).orderBy("doc_id")
    assert values(result_df, "text") == [expected for _, expected in cases]


def test_removes_duplicate_line_at_every_position(spark):
    unique_lines = [make_line(RNG) for _ in range(700)]
    with_footer = [f"{line}\n{text('A')}" for line in unique_lines]
    corpus_df = documents(
        spark, [*with_footer, text("ABA"), "\n".join([*unique_lines, text("CADA")])]
    )
    result_df = remove_aligned_lines(corpus_df).orderBy("doc_id")
    assert values(result_df, "text") == [
        with_footer[0],
        *unique_lines[1:],
        text("B"),
        text("CD"),
    ]


@pytest.mark.parametrize("sizes", [(3, 7), (3, 9, 16, 35), (29, 30)])
def test_line_dedup_matches_reference(spark, sizes):
    rng = random.Random(4)
    doc_lines = []
    for topic in "abcdefghij":
        line_pool = [
            f"{topic}{index}".ljust(rng.choice(sizes), ".")
            for index in range(rng.randint(3, 30))
        ]
        doc_lines += [rng.choices(line_pool, k=rng.randint(1, 10)) for _ in range(40)]
    texts = [rng.choice(["\n", "\n\n"]).join(lines) for lines in doc_lines]
    result_df = remove_aligned_lines(documents(spark, texts)).orderBy("doc_id")
    expected = [
        reference_line_dedup(lines, doc_lines[:index])
        for index, lines in enumerate(doc_lines)
    ]
    assert [
        deduplicated.split() for deduplicated in values(result_df, "text")
    ] == expected


def test_deduplicates_long_document_overlapping_thousands_of_others(spark):
    pages = [make_text(RNG, 4) for _ in range(8000)]
    long_text = "\n".join(pages)
    result_df = remove_aligned_lines(
        documents(spark, [*pages[:4000], long_text, *pages[4000:]])
    ).orderBy("doc_id")
    assert values(result_df, "text") == [
        *pages[:4000],
        "\n".join(pages[4000:]),
        *[""] * 4000,
    ]


def test_candidate_pairs_grow_linearly_with_repeated_boilerplate(spark):
    def count_candidate_pairs(num_docs):
        rng = random.Random(5)
        body_lines = [make_line(rng) for _ in range(num_docs + 1)]
        texts = [
            "\n".join([text("A"), line, text("A"), next_line, text("A")])
            for line, next_line in pairwise(body_lines)
        ]
        return (
            find_first_occurrences(build_line_indexes(documents(spark, texts)))
            .select("doc_id", "source_id")
            .distinct()
            .count()
        )

    assert (count_candidate_pairs(300), count_candidate_pairs(600)) == (597, 1197)


def test_memory_is_bounded_for_one_million_single_character_lines(spark):
    long_text = "\n".join(random.Random(6).choices("abcdefgh", k=1_000_000))
    (index_row,) = build_line_indexes(documents(spark, [long_text])).collect()
    tracemalloc.start()
    num_windows = sum(
        len(keys) for keys, *_ in line_dedup._windows([0], [index_row.lines], 30)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert num_windows < 1_000_000 and peak_bytes < 150_000_000

    corpus_df = documents(spark, [long_text, f"Y\n{long_text}\nZ", long_text[:9]])
    assert values(remove_aligned_lines(corpus_df).orderBy("doc_id"), "text") == [
        long_text,
        "Y\nZ",
        "",
    ]


def test_handles_edge_case_rows(spark):
    long_text = make_text(RNG, 20_000)
    cases = [
        ((1, None), None),
        ((2, ""), ""),
        ((3, "\n \n"), "\n \n"),
        ((4, "\n \n"), "\n \n"),
        ((None, text("AB")), text("AB")),
        *[((5, text("AB")), text("AB"))] * 2,
        *[((6, text("ABC")), text("C"))] * 2,
        ((6, text("DE")), text("DE")),
        ((7, long_text), long_text),
        ((8, f"🙂 first\n{long_text}\nlast"), "🙂 first\nlast"),
    ]
    corpus_df = with_conflicting_columns(
        documents(spark, [row for row, _ in cases]), "removed_chars"
    )
    result = remove_aligned_lines(corpus_df).collect()
    expected = [(doc_id, expected_text) for (doc_id, _), expected_text in cases]
    assert sorted(((row.doc_id, row.text) for row in result), key=str) == sorted(
        expected, key=str
    )
    assert (
        conflicting_columns_preserved(result)
        and min(row.removed_chars for row in result) == 0
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_aligned_lines(documents(spark, [])).collect() == []
