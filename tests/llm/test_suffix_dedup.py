import random
import re

import pytest

from cabcast.llm.jobs import deduplicated_passages
from cabcast.llm.suffix_dedup import remove_repeated_passages
from tests.comparing import values
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    make_line,
    inject_task_failures,
    with_conflicting_columns,
)


def reference_suffix_dedup(texts, min_words):
    """Return each text's words after removing every window that has an earlier, non-overlapping occurrence."""
    first_seen, deduplicated = {}, []
    for doc_id, text in enumerate(texts):
        words, removed_indices = text.split(), set()
        for start in range(len(words) - min_words + 1):
            first_occurrence = first_seen.setdefault(
                tuple(words[start : start + min_words]), (doc_id, start)
            )
            if first_occurrence <= (doc_id, start - min_words):
                removed_indices.update(range(start, start + min_words))
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    return deduplicated


@pytest.mark.parametrize(
    ("alphabet", "min_words", "block"),
    [("ab", 12, 1024), ("ab", 12, 3), ("abcdef", 3, 5)],
)
def test_dedup_matches_brute_force_regardless_of_block_size(
    spark, alphabet, min_words, block
):
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices(alphabet, k=rng.randrange(8 * min_words)))
        for _ in range(40)
    ]
    texts += [texts[5], f"{texts[7]} {texts[9]}", "z " * 40, "y x " * 30]
    result_df = remove_repeated_passages(
        documents(spark, texts), min_words, block
    ).orderBy("doc_id")
    assert [
        text.split() for text in values(result_df, "text")
    ] == reference_suffix_dedup(texts, min_words)


def test_job_matches_brute_force_on_full_table(spark, medium_dir):
    texts = values(
        spark.read.parquet(f"{medium_dir}/documents.parquet").orderBy("doc_id"), "text"
    )
    result = sorted(deduplicated_passages(spark, medium_dir).collect())
    assert [row.text.split() for row in result] == reference_suffix_dedup(texts, 50)
    assert 0 < sum(row.removed_chars > 0 for row in result) < len(texts) / 2


def test_keeps_only_first_occurrence_of_shared_passage_despite_task_failures(spark):
    rng = random.Random(4)
    passage = make_line(rng, 50)
    short_passage = make_line(rng, 49)
    texts = [
        f"{make_line(rng, 30)} a{n}\n{passage if n % 2 else short_passage} b{n} {make_line(rng, 30)}"
        for n in range(200)
    ]
    corpus_df = inject_task_failures(documents(spark, texts))
    result = (
        remove_repeated_passages(corpus_df, block_suffixes=16)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == texts[:2] + [
        text.replace(passage, "") for text in texts[2:]
    ]
    assert [texts[3][start:end] for start, end in result[3].removed_spans] == [passage]


def test_handles_edge_case_rows(spark):
    rng = random.Random(5)
    passage = make_line(rng, 60)
    other_passage = make_line(rng, 60)
    long_text = make_line(rng, 150_000)
    cases = [
        ((1, None), None),
        ((2, ""), ""),
        ((None, passage), passage),
        *[((3, passage), passage)] * 2,
        *[((4, f"é🙂 {re.sub(' ', ' \t\n', passage)} end"), "é🙂  end")] * 2,
        ((4, other_passage), other_passage),
        ((5, long_text), long_text),
        ((6, f"{long_text} more"), " more"),
    ]
    corpus_df = with_conflicting_columns(
        documents(spark, [row for row, _ in cases]), "removed_spans"
    )
    result = remove_repeated_passages(corpus_df).collect()
    expected = [(doc_id, expected_text) for (doc_id, _), expected_text in cases]
    assert sorted(((row.doc_id, row.text) for row in result), key=str) == sorted(
        expected, key=str
    )
    assert conflicting_columns_preserved(result)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
