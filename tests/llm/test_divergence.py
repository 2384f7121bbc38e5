import random
import re
from collections import Counter

import pytest

from cabcast.llm import divergence, term_vectors
from cabcast.llm.divergence import audit_sources
from cabcast.llm.jobs import source_divergence
from tests.comparing import table, values
from tests.llm.corpora import make_line, with_conflicting_columns

DOCUMENTS_SCHEMA = "text string, lang string, source string"


def reference_tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def reference_divergence_rows(lang, counts_by_source, top_terms=50):
    """Compute divergence rows by brute force from per-source counts of the vocabulary terms."""
    corpus_counts = sum(counts_by_source.values(), Counter())

    def compute_distribution(counts):
        total = counts.total()
        return {
            term: 1 + 10**9 * (counts[term] + 5) // (total + 5 * len(corpus_counts))
            for term in corpus_counts
        }

    distributions = {
        source: compute_distribution(counts)
        for source, counts in counts_by_source.items()
    }
    q = compute_distribution(corpus_counts)
    for source, p in distributions.items():
        l1_distances = {
            item: sum(abs(p[t] - other[t]) for t in corpus_counts)
            for item, other in distributions.items()
            if item != source
        }
        overrepresented_terms = {
            term: p[term] - q[term]
            for term in counts_by_source[source]
            if p[term] > q[term]
        }
        for part, scores, limit in (
            ("pair", l1_distances, None),
            ("term", overrepresented_terms, top_terms),
        ):
            ranked_items = sorted(
                scores, key=lambda item: (-scores[item], item.encode())
            )[:limit]
            yield from (
                (lang, source, part, item, scores[item], rank)
                for rank, item in enumerate(ranked_items, 1)
            )


def reference_audit(rows, min_documents, top_terms=50):
    rows, result = [
        (reference_tokenize(text or ""), lang or "", source or "")
        for text, lang, source in rows
    ], []
    for lang in {row[1] for row in rows}:
        lang_docs = [
            (terms, source) for terms, doc_lang, source in rows if doc_lang == lang
        ]
        doc_frequencies = Counter(term for terms, _ in lang_docs for term in set(terms))
        counts_by_source = {source: Counter() for _, source in lang_docs}
        for terms, source in lang_docs:
            counts_by_source[source].update(
                term for term in terms if doc_frequencies[term] >= min_documents
            )
        result += reference_divergence_rows(lang, counts_by_source, top_terms)
    return sorted(result)


def make_edge_case_rows():
    rng = random.Random(30)
    fragments = [
        "Ba",
        "ba",
        "É",
        "é",
        "İ",
        "￮",
        "🙂",
        " ",
        " ",
        "_",
        "7",
        "\n",
        "\x00",
        "@",
        "[",
        "{",
        "z",
    ]
    rows = [
        ("".join(rng.choices(fragments, k=30)), rng.choice("xy"), rng.choice("aab￮🙂"))
        for _ in range(150)
    ]
    rows += [
        (None, "x", "silent"),
        ("", "x", None),
        ("ba", "x", ""),
        (make_line(rng, 100_000), "x", "a"),
        *[rows[0]] * 3,
    ]
    return rows + [
        ("too few", None, "a"),
        ("too rare", "", "b"),
        *[(word, "bare", word) for word in "abc"],
    ]


@pytest.mark.parametrize(("languages", "terms"), [(32, 10**6), (1, 10**6), (32, 0)])
def test_edge_case_rows_match_reference_within_and_beyond_vectorizer_limits(
    spark, monkeypatch, languages, terms
):
    monkeypatch.setattr(term_vectors, "VECTORIZED_LANGUAGES", languages)
    monkeypatch.setattr(term_vectors, "VECTORIZED_TERMS", terms)
    monkeypatch.setattr(term_vectors, "TERMS_PER_BLOCK", 16)
    corpus_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, make_edge_case_rows()),
        "terms",
        "votes",
        "vector",
        "item",
    )
    assert sorted(
        values(audit_sources(corpus_df, min_documents=3, top_terms=7))
    ) == reference_audit(make_edge_case_rows(), 3, 7)


def test_distributions_stay_exact_for_trillions_of_occurrences(spark, monkeypatch):
    counts_by_source = {
        "a": Counter(x=3 * 10**13 + 1, y=7),
        "b": Counter(x=10**13 - 3, z=2 * 10**13),
    }
    rows = [
        ("en", source, 0, list(map(ord, counts)), list(counts.values()))
        for source, counts in counts_by_source.items()
    ]
    vectors_df = table(
        spark,
        "lang string, source string, block int, indices array<int>, values array<bigint>",
        rows,
    )
    vocabulary_df = table(
        spark,
        "lang string, index int, term string",
        [("en", ord(term), term) for term in "xyz"],
    )
    monkeypatch.setattr(
        divergence, "source_vectors", lambda *_: (vocabulary_df, vectors_df)
    )
    assert sorted(values(audit_sources(vectors_df))) == sorted(
        reference_divergence_rows("en", counts_by_source)
    )


def test_source_divergence_job_matches_reference(spark, medium_dir):
    rows = values(
        spark.read.parquet(f"{medium_dir}/documents.parquet"), "text", "lang", "source"
    )
    result_df = source_divergence(spark, medium_dir)
    assert result_df.dtypes[2:] == [
        ("part", "string"),
        ("item", "string"),
        ("value", "bigint"),
        ("rank", "int"),
    ]
    assert sorted(values(result_df)) == reference_audit(rows, 30)


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(table(spark, DOCUMENTS_SCHEMA, [])).collect() == []
