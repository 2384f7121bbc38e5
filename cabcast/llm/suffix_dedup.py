"""Remove repeated passages using a sparse, word-level suffix array.

Only suffixes that start at a minimizer are indexed. A minimizer is the position in a window of
``min_words`` words whose next ``anchor_words`` words (the anchor) have the smallest hash. Identical
windows select the same position, so every occurrence of a repeat contains an indexed suffix.

1. Suffixes whose anchor occurs only once cannot match, so they are dropped before words are attached.
2. Spark sorts the rest. Adjacent suffixes in that order show how far a match extends to the right, and
   adjacent suffixes ordered by preceding words show how far it extends to the left. Each suffix stores
   only the words in its own windows; a longer repeat is the union of matches from consecutive suffixes.
3. Suffixes with a frequent anchor are salted across blocks. The first occurrence of a window in each
   block is then compared by hash with the first occurrences in other blocks, so no repeat is missed.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from cabcast.llm.batches import flat_map, map_values
from cabcast.llm.cuts import Span, remove_spans, get_versioned_texts
from cabcast.llm.joins import salted_join
from cabcast.sources.workspace import materialize, scratch_tables

MIN_WORDS = 50
BLOCK_SUFFIXES = 1024
_WINDOW_BATCH_SIZE = 1 << 15
_WORD = re.compile(r"[^ \t-\r]+")
_SUFFIXES_SCHEMA = (
    "anchor bigint, occurrences bigint, doc_id bigint, version bigint, position bigint, "
    "least_left int, most_left int, before binary, after binary"
)
_MATCHES_SCHEMA = "doc_id bigint, version bigint, anchor bigint, start bigint, end bigint, undecided bigint"


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    block_suffixes: int = BLOCK_SUFFIXES,
) -> DataFrame:
    """Remove duplicate passages of at least ``min_words`` words from ``text``, keeping the first occurrence.

    A passage is a duplicate if it occurs in a document with a smaller ``doc_id``, or earlier in the same
    document without overlapping. Words are split on ASCII whitespace and compared by 32-bit hash. A task
    receives about ``block_suffixes`` suffixes per anchor; this setting does not affect the result.

    All rows are returned, with ``removed_spans`` (code point offsets in the original text) and ``removed_chars``.
    Null, empty and short texts, and rows with a null id, are unchanged. Duplicate rows count as one
    document and get the same output. Texts are never truncated, and empty input produces empty output.
    The two added columns overwrite existing columns of the same name; all others pass through.
    """
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    shape = _WindowShape(min_words, anchor_words=max(1, min_words // 4))
    texts = get_versioned_texts(documents)
    with scratch_tables(documents.sparkSession) as write_scratch:
        anchors = map_values(
            F.col("text"),
            lambda batch: [shape.anchors(text) for text in batch],
            "array<bigint>",
        )
        doc_anchors = write_scratch(texts.select("doc_id", anchors.alias("anchors")))
        repeated_anchors = write_scratch(
            _find_repeated_anchors(
                doc_anchors.select("doc_id", F.explode("anchors").alias("anchor"))
            )
        )
        candidates = texts.join(repeated_anchors.hint("shuffle_hash"), "doc_id")
        suffix_array = _sort_suffixes_in_blocks(
            flat_map(candidates, shape.suffixes, _SUFFIXES_SCHEMA),
            shape,
            block_suffixes,
        )
        repeats = materialize(
            _resolve_cross_block_matches(
                suffix_array.mapInArrow(shape.matches, _MATCHES_SCHEMA)
            )
        )
    return remove_spans(documents, repeats, _passages_to_spans)


@dataclass(frozen=True)
class _WindowShape:
    """Window and anchor lengths, with the executor-side logic for extracting and matching suffixes."""

    window_words: int
    anchor_words: int

    @property
    def reach(self) -> int:
        """The number of words in a window outside its anchor, left and right combined."""
        return self.window_words - self.anchor_words

    def anchors(self, text: str) -> np.ndarray:
        return self._minimisers(_hash_words(text))[0]

    def suffixes(
        self, doc_id: int, version: int, text: str, occurrences: list[tuple[int, int]]
    ) -> Iterator[tuple]:
        """Yield the indexed suffixes whose anchors repeat, with the left and right context their windows cover."""
        word_hashes = _hash_words(text)
        counts = dict(occurrences)
        for anchor, position, min_left, max_left in zip(
            *(column.tolist() for column in self._minimisers(word_hashes))
        ):
            if anchor in counts:
                before = word_hashes[position - max_left : position][::-1].tobytes()
                after = word_hashes[
                    position
                    + self.anchor_words : position
                    - min_left
                    + self.window_words
                ].tobytes()
                yield anchor, counts[
                    anchor
                ], doc_id, version, position, min_left, max_left, before, after

    def matches(self, blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the repeats within each block of sorted suffixes, plus windows that need a cross-block check."""
        for block in blocks:
            if len(block):
                yield from self._block_matches(block)

    def _minimisers(self, word_hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each minimizer's hash, position, and min and max word offset in the windows that select it."""
        if len(word_hashes) < self.window_words:
            return (np.empty(0, np.int64),) * 4
        anchor_hashes = _hash_rows(
            sliding_window_view(word_hashes.astype(np.uint64), self.anchor_words)
        )
        windows = sliding_window_view(anchor_hashes, self.reach + 1)
        batches = (
            windows[start : start + _WINDOW_BATCH_SIZE]
            for start in range(0, len(windows), _WINDOW_BATCH_SIZE)
        )
        offsets = np.concatenate([batch.argmin(axis=1) for batch in batches])
        positions, first, count = np.unique(
            offsets + np.arange(len(offsets)), return_index=True, return_counts=True
        )
        return (
            anchor_hashes[positions],
            positions,
            offsets[first + count - 1],
            offsets[first],
        )

    def _block_matches(self, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        anchor, occurrences, doc_id, _, position, min_left, max_left = (
            column.to_numpy() for column in block.columns[:7]
        )
        before, after = (_to_word_matrix(block[name]) for name in ("before", "after"))
        _, group, sizes = np.unique(anchor, return_inverse=True, return_counts=True)
        is_split = sizes[group] < occurrences

        right_lcp = np.where(
            np.diff(group, prepend=-1) == 0, _compute_lcp_array(after), -1
        )
        left_order = np.lexsort(before.T[::-1])
        left_lcp = _compute_lcp_array(before[left_order])
        left_rank = np.argsort(left_order)

        corpus_order = np.lexsort((position, doc_id))
        start, end = position.copy(), position.copy()
        for left in range(self.reach + 1):
            right = self.reach - left
            rows = corpus_order[((min_left <= left) & (left <= max_left))[corpus_order]]
            # Two suffixes share this window if every LCP between them is long enough, in both sort orders.
            window_ids = (
                np.cumsum(right_lcp < right) * (len(block) + 1)
                + np.cumsum(left_lcp < left)[left_rank]
            )
            _, first_indices, inverse = np.unique(
                window_ids[rows], return_index=True, return_inverse=True
            )
            first = rows[first_indices[inverse]]
            is_repeat = (doc_id[rows] > doc_id[first]) | (
                position[rows] >= position[first] + self.window_words
            )

            matched = rows[is_repeat]
            start[matched] = position[matched] - left
            end[matched] = np.maximum(end[matched], start[matched] + self.window_words)
            if len(unresolved := rows[~is_repeat & is_split[rows]]):
                digests = (
                    _hash_rows(
                        np.hstack(
                            [before[unresolved, :left], after[unresolved, :right]]
                        )
                    )
                    + left
                )
                window_start = position[unresolved] - left
                yield _build_match_batch(
                    block,
                    unresolved,
                    window_start,
                    window_start + self.window_words,
                    pa.array(digests),
                )
        matched = np.flatnonzero(end > start)
        yield _build_match_batch(
            block,
            matched,
            start[matched],
            end[matched],
            pa.nulls(len(matched), pa.int64()),
        )


def _find_repeated_anchors(postings: DataFrame) -> DataFrame:
    """Map each document's anchors to their corpus frequency, keeping only anchors that occur more than once."""
    repeated = postings.groupBy("anchor").count().filter(F.col("count") > 1)
    occurrences = F.map_from_entries(F.collect_set(F.struct("anchor", "count")))
    return (
        salted_join(postings, repeated, ["anchor"], "doc_id")
        .groupBy("doc_id")
        .agg(occurrences.alias("occurrences"))
    )


def _sort_suffixes_in_blocks(
    suffixes: DataFrame, shape: _WindowShape, block_suffixes: int
) -> DataFrame:
    salt = F.pmod(
        F.xxhash64("doc_id", "position"), F.ceil(F.col("occurrences") / block_suffixes)
    )
    sorted_df = suffixes.repartition("anchor", salt).sortWithinPartitions(
        "anchor", "after"
    )
    return sorted_df.withColumns(
        {
            side: F.expr(f"rpad({side}, {4 * shape.reach})")
            for side in ("before", "after")
        }
    )


def _resolve_cross_block_matches(matches: DataFrame) -> DataFrame:
    """Resolve repeats across blocks.

    Each block emits only its first occurrence of a window, so groups stay small even for the most frequent windows.
    """
    window_key = F.coalesce("undecided", F.xxhash64("doc_id", "start"))
    window_spec = Window.partitionBy("anchor", window_key).orderBy("doc_id", "start")
    with_first = matches.withColumns(
        {f"first_{name}": F.first(name).over(window_spec) for name in ("doc_id", "end")}
    )
    repeats = with_first.filter(
        "undecided IS NULL OR doc_id > first_doc_id OR start >= first_end"
    )
    return repeats.select("doc_id", "version", "start", "end")


def _hash_words(text: str) -> np.ndarray:
    return np.fromiter(map(xxh32_intdigest, text.encode().split()), np.uint32)


def _to_word_matrix(padded: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(padded.to_pylist()), np.uint32).reshape(
        len(padded), -1
    )


def _hash_rows(word_hashes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each row, using a large odd base."""
    powers = np.full(word_hashes.shape[1], 0x9E3779B97F4A7C15, np.uint64).cumprod()
    return (word_hashes @ powers).view(np.int64)


def _compute_lcp_array(words: np.ndarray) -> np.ndarray:
    """Return the length in words of each row's longest common prefix (LCP) with the previous row."""
    lcp = np.logical_and.accumulate(words[1:] == words[:-1], axis=1).sum(axis=1)
    return np.concatenate([[0], lcp])


def _build_match_batch(
    block: pa.RecordBatch,
    rows: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    unresolved_hashes: pa.Array,
) -> pa.RecordBatch:
    keys = {name: block[name].take(rows) for name in ("doc_id", "version", "anchor")}
    return pa.RecordBatch.from_pydict(
        keys | {"start": start, "end": end, "undecided": unresolved_hashes}
    )


def _passages_to_spans(text: str, passages: list[Span]) -> list[Span]:
    word_spans = np.fromiter(
        (word.span() for word in _WORD.finditer(text)), np.dtype((np.int64, 2))
    )
    return [
        (int(word_spans[start, 0]), int(word_spans[end - 1, 1]))
        for start, end in passages
    ]
