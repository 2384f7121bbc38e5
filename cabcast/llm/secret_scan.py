"""Detect credentials in text, using three regexes for known formats and a trained tagger for the rest.

The tagger is a linear-chain conditional random field (CRF) with Viterbi decoding. It assigns each token a
BIO (begin, inside, outside) tag based on the token's shape, its neighbours and the file type.
"""

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, compress, groupby, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.functions.hashing import uniform
from cabcast.llm.batches import (
    flat_map,
    map_columns,
    map_partitions,
    map_values,
    text_or_empty,
)
from cabcast.llm.credentials import Part, generate_synthetic_snippet
from cabcast.llm.crf import BEGIN, INSIDE, TAGS, TokenSequence, ChainModel, fit_weights
from cabcast.llm.cuts import Span, merge_spans
from cabcast.llm.token_features import Tokens
from cabcast.sources.workspace import scratch_tables

# Limits on the tagger's training data when a corpus has no labelled secrets.
SAMPLE_DOCUMENTS = 800
SAMPLE_DOCUMENT_CHARS = 10_000
VOCABULARY_WORDS = 512

# Maps each kind to (regex, minimum secret length). The last group, or the whole match if none, is the secret.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 32),
}
TAGGED_KIND = "tagged"

_SHARDS, _EPOCHS, _TEXTS_PER_STEP = 4, 6, 4
_SECRETS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class SecretTagger:
    """A fitted CRF and the sorted vocabulary used for its features."""

    vocabulary: np.ndarray
    model: ChainModel

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's Viterbi-decoded secret spans as code point offsets. Spans never cross lines."""
        tokens = Tokens(texts)
        spans_by_text = [[] for _ in texts]
        tags = self.model.viterbi(tokens.chain(self.vocabulary))
        tagged_indices = np.flatnonzero(tags)
        is_continuation = (tags[tagged_indices] == INSIDE) & (
            tags[tagged_indices - 1] > 0
        )
        starts, ends = tokens.spans(
            tagged_indices[~is_continuation],
            tagged_indices[~np.roll(is_continuation, -1)],
        )
        for start, end, index in zip(
            starts, ends, np.searchsorted(tokens.offsets, starts, "right") - 1
        ):
            spans_by_text[index].append(
                (int(start - tokens.offsets[index]), int(end - tokens.offsets[index]))
            )
        return spans_by_text


def scan_secrets(
    documents: DataFrame, tagger: SecretTagger, whole_matches: bool = False
) -> DataFrame:
    """Scan each full ``text`` and add ``secrets``: structs of ``kind``, ``start`` and exclusive ``end`` in code points.

    Includes every match from ``find_pattern_spans``, plus tagger spans (kind 'tagged') that those matches do
    not fully cover. Secrets are sorted by start, then by kind in ``PATTERNS`` order. A null or empty text has
    none. Rows are scanned independently using only their text, so ids, duplicate rows and empty tables need
    no special handling. An existing ``secrets`` column is overwritten, and all others pass through. With
    ``whole_matches``, an assignment's span starts at its name (for reporting) instead of its value (for masking).
    """

    def scan_batch(texts: list[str]) -> Iterator[list[tuple]]:
        for text, tagged_spans in zip(texts, tagger.spans(texts)):
            spans, is_covered = find_pattern_spans(text, whole_matches), np.zeros(
                len(text) if tagged_spans else 0, bool
            )
            for _, start, end in spans:
                is_covered[start:end] = True
            spans += [
                (TAGGED_KIND, start, end)
                for start, end in tagged_spans
                if not is_covered[start:end].all()
            ]
            yield sorted(spans, key=itemgetter(1))

    return documents.withColumn(
        "secrets",
        map_values(
            text_or_empty(), lambda texts: list(scan_batch(texts)), _SECRETS_TYPE
        ),
    )


def redact_secrets(scanned: DataFrame, mask: str = "<SECRET>") -> DataFrame:
    """Replace each secret that ``scan_secrets`` found in ``text`` with ``mask``, merging overlapping spans."""

    def redact(text: str, secrets: list[dict]) -> str:
        parts = _split_at_secrets(
            text, merge_spans((secret["start"], secret["end"]) for secret in secrets)
        )
        return "".join(mask if is_secret else part for part, is_secret in parts)

    to_redact = F.when(
        F.size("secrets") > 0, F.struct(text_or_empty().alias("text"), "secrets")
    )
    redacted = map_values(
        to_redact, lambda rows: [row and redact(**row) for row in rows], "string"
    )
    return scanned.withColumn("text", F.coalesce(redacted, "text"))


def find_pattern_spans(
    text: str, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    """Return each pattern's leftmost non-overlapping matches, dropping secrets below the minimum length.

    A span covers only the secret unless ``whole_matches`` is set.
    """
    return [
        (kind, *match.span(0 if whole_matches else pattern.groups))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]


def generate_training_examples(
    documents: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    document_chars: int = SAMPLE_DOCUMENT_CHARS,
) -> DataFrame:
    """Generate training examples for ``fit_tagger`` from an unlabelled corpus.

    Samples up to ``sample_documents`` whole texts of at most ``document_chars`` characters by hashing ``doc_id``.
    Their labelled secrets are the regex matches, plus synthetic credentials injected alongside hard negatives.
    Also generates ``sample_documents`` synthetic config files, so even an empty corpus yields a working tagger.
    """
    fraction = 4 * sample_documents / max(documents.count(), 1)
    candidates = documents.select(
        uniform("doc_id").alias("ticket"), text_or_empty().alias("text")
    )
    candidates = candidates.filter(
        (F.col("ticket") < fraction) & (F.length("text") <= document_chars)
    )
    sampled = (
        candidates.orderBy("ticket", "text")
        .limit(sample_documents)
        .selectExpr("xxhash64(ticket) AS seed", "text")
    )
    synthetic = documents.sparkSession.range(
        sample_documents, numPartitions=1
    ).selectExpr("id", "''")
    return flat_map(
        sampled.union(synthetic),
        _example,
        "text string, secrets array<struct<start: int, end: int>>",
    )


def fit_tagger(
    examples: DataFrame, vocabulary_words: int = VOCABULARY_WORDS
) -> SecretTagger:
    """Fit a tagger on a sample of rows with ``text`` and ``secrets`` (structs of ``start`` and ``end``).

    Each task fits one shard of the sample in memory, and the resulting weights are averaged (Mann et al.,
    2009). A null text or list is treated as empty. With no examples, the tagger tags nothing.
    """

    def count_words(texts: list[str]) -> Iterator[tuple]:
        yield np.unique(
            Tokens(texts).described().words.view(np.int64), return_counts=True
        )

    def fit_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            sequences = [
                _build_tagged_sequence(batch, vocabulary)
                for batch in batched(shard_rows, _TEXTS_PER_STEP)
            ]
            yield shard, fit_weights(sequences, n_features, _EPOCHS).tobytes()

    with scratch_tables(examples.sparkSession) as store:
        shard = F.pmod(F.xxhash64("text"), F.lit(_SHARDS)).cast("int").alias("shard")
        rows = store(examples.select(shard, text_or_empty().alias("text"), "secrets"))
        counts = (
            map_columns(rows.select("text"), count_words, "word bigint, n bigint")
            .groupBy("word")
            .sum("n")
        )
        top_words = [
            word
            for word, _ in counts.orderBy(F.desc("sum(n)"), "word").take(
                vocabulary_words
            )
        ]
        vocabulary = np.sort(np.array(top_words, np.int64).view(np.uint64))
        n_features = Tokens.feature_count(vocabulary)
        partitioned = rows.repartitionById(_SHARDS, "shard").sortWithinPartitions(
            "shard", F.xxhash64("text")
        )
        shard_models = sorted(
            map_partitions(
                partitioned, fit_shards, "shard int, weights binary"
            ).collect()
        )
    weight_sum = sum(
        (np.frombuffer(row.weights) for row in shard_models),
        np.zeros((n_features + len(TAGS)) * len(TAGS)),
    )
    return SecretTagger(
        vocabulary,
        ChainModel.of(weight_sum.reshape(-1, len(TAGS)) / max(len(shard_models), 1)),
    )


def _split_at_secrets(text: str, secrets: list[Span]) -> list[Part]:
    bounds = [0, *(bound for span in secrets for bound in span), len(text)]
    return [
        (text[start:end], index % 2 == 1)
        for index, (start, end) in enumerate(pairwise(bounds))
    ]


def _example(seed: int, text: str) -> Iterator[tuple]:
    """Inject synthetic snippets into ``text`` at random spaces, or generate a snippet-only file if it is empty."""
    rng, parts = random.Random(seed), []
    for part, is_secret in _split_at_secrets(
        text, merge_spans(span[1:] for span in find_pattern_spans(text))
    ):
        spaces = [space.end() for space in re.finditer(" ", part)]
        for start, end in pairwise(
            [
                0,
                *sorted(rng.sample(spaces, min(len(spaces) // 8, rng.randint(0, 6)))),
                None,
            ]
        ):
            parts += [
                (part[start:end], is_secret),
                *([*generate_synthetic_snippet(rng), (" ", False)] if end else []),
            ]
    for _ in range(0 if text else rng.randint(1, 20)):
        parts += [*generate_synthetic_snippet(rng), (rng.choice("\n\n "), False)]
    segments, secret_flags = zip(*parts)
    yield "".join(segments), list(
        compress(pairwise(accumulate(map(len, segments), initial=0)), secret_flags)
    )


def _build_tagged_sequence(
    rows: Sequence[tuple], vocabulary: np.ndarray
) -> tuple[TokenSequence, np.ndarray]:
    tokens = Tokens([text for _, text, _ in rows])
    starts, ends, *_ = tokens.described()
    (sequence,) = tokens.chain(vocabulary, len(starts))
    tags = np.zeros(len(starts), np.intp)
    for offset, (_, _, secrets) in zip(tokens.offsets, rows):
        for start, end in merge_spans(
            (secret["start"], secret["end"]) for secret in secrets or ()
        ):
            span_tags = tags[
                ends.searchsorted(offset + start, "right") : starts.searchsorted(
                    offset + end
                )
            ]
            span_tags[:1], span_tags[1:] = BEGIN, INSIDE
    return sequence, tags * ~sequence.is_break
