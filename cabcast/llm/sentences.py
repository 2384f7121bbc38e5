"""Normalize sentences and derive sentence-level labels from document-level labels.

Most sentences in a toxic document are harmless. The toxic ones are identified by a cue: a character n-gram
(a word, a stem or part of a phrase) that occurs in far more toxic texts than clean ones. Cues are only used
to select training sentences, not for scoring.
"""

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcast.llm.batches import flat_map, map_columns, map_values
from cabcast.llm.string_kernel import WINDOW_CHARS
from cabcast.sources.workspace import materialize, scratch_tables

CUE_CHARS = 6
PASSAGE_CHARS = 1 << 18

_SENTENCE_END = re.compile(r"[.!?]\s|\n")
_NOT_LETTERS = re.compile(r"[^\w\s]+|[\d_]+")
_SPACED_LETTERS = re.compile(r" \w(?: \w){3,}(?= )")
_REPEATED_CHARS = re.compile(r"(\w)\1\1+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Maximum ratio of clean to toxic texts containing a cue, to tolerate label noise.
_LABEL_NOISE_RATE = 1 / 3
# Some harmless n-gram reaches an evidence score of e by chance in about one in exp(e) samples.
_SURE_EVIDENCE, _LIKELY_EVIDENCE = 5, 1


def plain_sentences(text: str) -> list[str]:
    """Split a text into normalized sentences of lowercase, letter-only words, padded with a space on each side.

    For example, "i.d1i.o.t", "idioooot" and "i d i o t" all become "idiot". Consecutive duplicate words are collapsed.
    """
    lines = _REPEATED_CHARS.sub(
        r"\1", _NOT_LETTERS.sub("", _SENTENCE_END.sub("\n", text.lower()))
    ).split("\n")
    deduplicated_lines = ([word for word, _ in groupby(line.split())] for line in lines)
    padded = "\n".join(f" {' '.join(words)} " for words in deduplicated_lines if words)
    return (
        _SPACED_LETTERS.sub(lambda match: f" {match[0][1::2]}", padded).split("\n")
        if padded
        else []
    )


def passages(text: str) -> Iterator[str]:
    """Split a text into passages, each ending at the first sentence boundary after ``PASSAGE_CHARS`` characters."""
    start = 0
    while boundary := _SENTENCE_END.search(text, start + PASSAGE_CHARS):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def label_sentences(sample: DataFrame) -> DataFrame:
    """Label the sentences in the output of ``sample_labelled_documents``.

    Returns rows of ``doc_id``, ``label``, ``sentence`` and its candidate windows in ``likely``.

    Every sentence of a clean text is labelled clean, and a single-sentence text keeps its label. In other
    toxic texts, a sentence is toxic if it has a high-confidence cue or, failing that, the text's strongest
    candidate cue. Toxic texts with no match get a second pass without the matched ones, so rarer cues can be
    detected. All other sentences are dropped. Only cues are collected to the driver, and there are fewer of
    them than characters in the sample.
    """
    sentences = map_values(
        F.col("text"), lambda texts: list(map(plain_sentences, texts)), "array<string>"
    )
    with scratch_tables(sample.sparkSession) as store:
        texts = store(
            sample.select(
                "doc_id", "label", F.array_distinct(sentences).alias("sentences")
            )
        )
        deduplicated = texts.join(
            F.broadcast(store(_copies(texts))), "doc_id", "left_anti"
        )
        labelled = materialize(_label_by_cues(texts, _find_cues(deduplicated)))
        matched_ids = labelled.filter("label = 1").select("doc_id")
        # Fall back to all texts if nothing matched: the apparent duplicates may only share a long toxic passage.
        cue_corpus = texts if matched_ids.isEmpty() else deduplicated
        unmatched, cue_corpus = (
            df.join(F.broadcast(matched_ids), "doc_id", "left_anti")
            for df in (texts, cue_corpus)
        )
        if (unmatched := unmatched.filter("label = 1")).isEmpty():
            return labelled
        return labelled.union(
            materialize(_label_by_cues(unmatched, _find_cues(cue_corpus)))
        )


def _label_by_cues(texts: DataFrame, cues: DataFrame) -> DataFrame:
    cue_hashes, evidence = (
        column.to_numpy() for column in cues.toArrow().sort_by("run").columns
    )
    schema = "doc_id bigint, label int, sentence string, likely array<string>"
    return flat_map(texts, _labelled, schema, runs=cue_hashes, evidence=evidence)


def _copies(texts: DataFrame) -> DataFrame:
    """Find near-duplicates of earlier texts with the same label, which would make all their n-grams look like cues."""
    exploded = texts.select("doc_id", "label", F.explode("sentences").alias("sentence"))
    hashed = exploded.selectExpr(
        "doc_id", "xxhash64(label, sentence) AS key", "length(sentence) AS chars"
    )
    flagged = hashed.withColumn(
        "is_repeat", F.min("doc_id").over(Window.partitionBy("key")) < F.col("doc_id")
    )
    return (
        flagged.groupBy("doc_id")
        .agg(F.expr("sum(if(is_repeat, chars, -chars)) > 0 AS is_copy"))
        .filter("is_copy")
    )


def _find_cues(texts: DataFrame) -> DataFrame:
    """Return candidate cues as an n-gram hash (``run``) and its ``evidence`` score.

    The score is a log-likelihood ratio against the prior probability that a harmless n-gram occurs in a
    toxic text, minus a correction for multiple comparisons.
    """
    joined = texts.select("label", F.array_join("sentences", "\n").alias("text"))
    n_chars = {0: 0, 1: 0} | dict(
        joined.groupBy("label").agg(F.sum(F.length("text"))).collect()
    )
    prior = (n_chars[1] + 1) / (n_chars[0] + n_chars[1] + 2)
    n_trials = (n_chars[0] + n_chars[1]) / (2 * CUE_CHARS)
    counts = map_columns(
        joined, _run_counts, "run bigint, clean bigint, toxic bigint"
    ).groupBy("run")
    return (
        counts.agg(
            F.sum("clean").alias("clean"),
            F.sum("toxic").alias("toxic"),
            F.expr("sum(clean + toxic) AS n"),
        )
        .filter(f"clean <= {_LABEL_NOISE_RATE} * toxic AND toxic > {prior}D * n")
        .selectExpr(
            "run",
            f"toxic * ln(toxic / n / {prior}D) + clean * ln(greatest(clean, 1) / n / {1 - prior}D)"
            f" - ln(1 + {n_trials}D / n / n) AS evidence",
        )
        .filter(F.col("evidence") > _LIKELY_EVIDENCE)
    )


def _run_counts(
    labels: list[int], texts: list[str]
) -> Iterator[tuple[np.ndarray, ...]]:
    for label in set(labels):
        sorted_hashes = (
            np.sort(_hash_ngrams(text))
            for text_label, text in zip(labels, texts)
            if text_label == label
        )
        distinct_hashes = [
            hashes[(np.diff(hashes, prepend=0) != 0) & (hashes != 0)]
            for hashes in sorted_hashes
        ]
        hashes, counts = np.unique(np.concatenate(distinct_hashes), return_counts=True)
        yield hashes, counts * (1 - label), counts * label


def _hash_ngrams(text: str) -> np.ndarray:
    """Return the hash of the n-gram starting at each character, or 0 if it would extend past the end of the line."""
    codes = np.frombuffer((text + "\n" * CUE_CHARS).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    hashes = np.zeros(len(text), np.uint64)
    is_valid = np.ones(len(text), bool)
    for chars in (codes[offset : offset + len(text)] for offset in range(CUE_CHARS)):
        hashes = (hashes + chars) * _HASH_MULTIPLIER
        is_valid = is_valid & (chars != ord("\n"))
    return (hashes * is_valid).view(np.int64)


def _labelled(
    doc_id: int,
    label: int,
    sentences: list[str],
    runs: np.ndarray,
    evidence: np.ndarray,
) -> Iterator[tuple]:
    if not label:
        yield from (
            (doc_id, 0, sentence, [sentence[len(sentence) // 3 :][:WINDOW_CHARS]])
            for sentence in sentences
        )
        return
    hashes = _hash_ngrams("\n".join(sentences))
    cue_indices = np.searchsorted(runs, hashes).clip(max=len(runs) - 1)
    scores = (
        evidence[cue_indices] * (runs[cue_indices] == hashes)
        if len(runs)
        else np.zeros(len(hashes))
    )
    threshold = np.clip(scores.max(initial=0), _LIKELY_EVIDENCE, _SURE_EVIDENCE)
    for sentence, sentence_scores in zip(
        sentences,
        np.split(scores, np.cumsum([len(sentence) + 1 for sentence in sentences])),
    ):
        if sentence_scores.max() >= threshold:
            starts = [
                max(sentence_scores.argmax() - (WINDOW_CHARS - CUE_CHARS) // 2, 0)
            ]
        elif len(sentences) == 1:
            starts = range(max(len(sentence) - WINDOW_CHARS, 0) + 1)
        else:
            continue
        yield doc_id, 1, sentence, [
            sentence[start : start + WINDOW_CHARS] for start in starts
        ]
