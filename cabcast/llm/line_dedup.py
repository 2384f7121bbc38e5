"""Line deduplication by pairwise alignment.

1. Each document is reduced to a line index: the hashes and lengths of its non-blank lines.
2. A window is a run of lines that just meets the minimum block size, so it tends to be rare even when its
   lines are common. A document is paired only with the earliest document containing each of its windows.
   This gives at most two candidate pairs per line, however many documents contain that line.
3. Each pair is aligned with patience diff, and matching blocks are removed from the later document.
   The shorter line index is shuffled to the longer one, so a long document that overlaps thousands of
   short ones is not shuffled or indexed once per pair.
4. The diff misses moved or repeated blocks. The window that produced the pair then anchors an additional
   alignment of the same two documents, so comparing against other documents would find nothing more.
"""

from array import array
from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cabcast.llm.batches import map_columns, map_partitions, map_values
from cabcast.llm.cuts import Span, remove_spans, get_versioned_texts
from cabcast.llm.joins import salted_join
from cabcast.llm.patience import (
    IndexedSequence,
    find_aligned_runs,
    common_prefix_length,
)
from cabcast.operators.parallel import task_count
from cabcast.sources.workspace import materialize, scratch_tables

MIN_BLOCK_CHARS = 30
_BLOCKS_SCHEMA = "doc_id bigint, version bigint, source_id bigint, start int, end int"
_WINDOWS_SCHEMA = "key bigint, doc_id bigint, n_lines int, first int, length int"
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def remove_aligned_lines(
    documents: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Remove from each ``text`` the line blocks that ``find_aligned_blocks`` finds in an earlier document.

    Every row is returned with ``removed_spans`` (code point offsets into the original text) and
    ``removed_chars``, which overwrite existing columns of those names. An exact duplicate ends up with empty
    text. Null or empty texts and rows with a null ``doc_id`` are unchanged. Rows that share an id are never
    deduplicated against each other, so duplicate rows produce identical output. Texts are aligned in full
    regardless of length. Empty input returns an empty DataFrame.
    """
    return remove_spans(
        documents, find_aligned_blocks(documents, min_block_chars), _blocks_to_spans
    )


def find_aligned_blocks(
    documents: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Return one row per line block ``[start, end)`` that ``doc_id`` shares with a lower ``source_id``.

    A line belongs to a block if and only if it is part of a run of lines that also appears in an earlier
    document. Runs shorter than ``min_block_chars`` are ignored as coincidental unless they cover the entire
    later document. Lines are compared by 64-bit hash after trimming whitespace. Blocks may overlap.
    """

    def align_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (longer_id, _), group_rows in groupby(rows, itemgetter(0, 1)):
            longer_docs = []
            for shorter_id, pair_rows in groupby(group_rows, itemgetter(2)):
                pairs = []
                for *_, version, lines, start, length, source_start in pair_rows:
                    if shorter_id is None:
                        longer_docs.append(_LineIndex(longer_id, version, lines))
                    elif lines is None:
                        for pair in pairs:
                            yield from pair.realign(source_start, start, length)
                    else:
                        for doc in longer_docs:
                            pairs.append(
                                _DocumentPair(
                                    doc,
                                    _LineIndex(shorter_id, version, lines),
                                    min_block_chars,
                                )
                            )
                            yield from pairs[-1].align()

    with scratch_tables(documents.sparkSession) as store:
        line_indexes = store(build_line_indexes(documents))
        overlaps = store(find_first_occurrences(line_indexes, min_block_chars))
        return materialize(
            map_partitions(
                _colocate_candidate_pairs(overlaps, line_indexes),
                align_partition,
                _BLOCKS_SCHEMA,
            )
        )


def build_line_indexes(documents: DataFrame) -> DataFrame:
    """Build a line index for each distinct document with a non-null id and at least one non-blank line.

    The output columns are ``doc_id``, ``version``, ``n_lines``, ``chars`` and ``lines``. ``lines`` packs three
    64-bit integers per line: its hash, its length and its line number in the text.
    """

    def index_lines(text: str) -> tuple[int, int, bytes]:
        entries = array("Q")
        for line_number, line in enumerate(text.split("\n")):
            if line := line.strip(" \t\r"):
                entries.extend((xxh64_intdigest(line.encode()), len(line), line_number))
        return len(entries) // 3, sum(entries[1::3]), entries.tobytes()

    index_col = map_values(
        F.col("text"),
        lambda batch: list(map(index_lines, batch)),
        "n_lines int, chars int, lines binary",
    )
    indexed = get_versioned_texts(documents).select(
        "doc_id", "version", F.inline(F.array(index_col))
    )
    return indexed.filter("n_lines > 0").distinct()


def find_first_occurrences(
    outlines: DataFrame, min_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Return each window that also appears in an earlier document, with the earliest one as ``source_id``.

    ``outlines`` is the materialized output of ``build_line_indexes``.
    """
    if min_chars < 1:
        raise ValueError("a block must have at least one character")
    doc_lines = outlines.select("doc_id", "lines")
    occurrences = windows = materialize(
        map_columns(doc_lines, _windows, _WINDOWS_SCHEMA, min_chars=min_chars)
    )
    # Safe to collect: there are fewer than min_chars ** 2 distinct (n_lines, chars) pairs.
    if (
        shapes := outlines.filter(F.col("chars") < min_chars)
        .select("n_lines", "chars")
        .distinct()
        .collect()
    ):
        occurrences = windows.union(
            map_columns(
                doc_lines,
                _short_runs,
                _WINDOWS_SCHEMA,
                shapes=sorted(map(tuple, shapes)),
            )
        )
    first_occurrences = occurrences.groupBy("key").agg(
        F.min("doc_id").alias("source_id"),
        F.max("doc_id").alias("last_id"),
        F.min_by("n_lines", "doc_id").alias("source_lines"),
        F.min_by("first", "doc_id").alias("source_first"),
    )
    shared_keys = first_occurrences.filter("source_id < last_id").drop("last_id")
    return (
        salted_join(windows, shared_keys, ["key"], "doc_id")
        .filter("source_id < doc_id")
        .drop("key")
    )


class _LineIndex(IndexedSequence):
    def __init__(self, doc_id: int, version: int, lines: bytes):
        entries = memoryview(lines).cast("Q")
        super().__init__(entries[0::3])
        self.doc_id = doc_id
        self.version = version
        self.sizes = entries[1::3]
        self.numbers = entries[2::3]


class _DocumentPair:
    """Aligns two line indexes and tracks which lines of the later document are already in a matching block."""

    def __init__(self, one: _LineIndex, other: _LineIndex, min_chars: int):
        self.old, self.new = (one, other) if one.doc_id < other.doc_id else (other, one)
        self._min_chars = min_chars
        self._in_block = np.zeros(len(self.new.items), bool)

    def align(self) -> Iterator[tuple]:
        for _, start, length in find_aligned_runs(self.old, self.new):
            yield from self._block(start, start + length)

    def realign(self, old_start: int, start: int, length: int) -> Iterator[tuple]:
        """Extend a shared window that the diff missed until the two documents diverge."""
        if not self._in_block[start : start + length].all():
            yield from self._block(
                start,
                start
                + common_prefix_length(
                    self.old.items[old_start:], self.new.items[start:]
                ),
            )

    def _block(self, start: int, end: int) -> Iterator[tuple]:
        new = self.new
        if (
            end - start == len(new.items)
            or sum(new.sizes[start:end]) >= self._min_chars
        ):
            self._in_block[start:end] = True
            yield new.doc_id, new.version, self.old.doc_id, new.numbers[
                start
            ], new.numbers[end - 1] + 1


class _LineBatch:
    """Concatenated line indexes, with prefix sums that give any run's size and hash in constant time."""

    def __init__(self, doc_ids: list[int], outlines: list[bytes]):
        hashes, sizes, _ = np.frombuffer(b"".join(outlines), np.uint64).reshape(-1, 3).T
        self.bounds = np.cumsum([0, *map(len, outlines)]) // (3 * hashes.itemsize)
        self.chars = np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)
        self._doc_ids = np.array(doc_ids)
        self._sums = np.cumulative_sum(
            hashes * np.full_like(hashes, _HASH_MULTIPLIER).cumprod(),
            include_initial=True,
        )
        self._inverse_powers = np.full_like(
            hashes, pow(_HASH_MULTIPLIER, -1, 2**64)
        ).cumprod()

    def rows(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the ``_WINDOWS_SCHEMA`` columns for the runs that fall within a single document."""
        doc_indices = np.searchsorted(self.bounds, starts, "right") - 1
        in_bounds = (starts >= 0) & (ends <= self.bounds[doc_indices + 1])
        doc_indices = doc_indices[in_bounds]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        keys = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        line_columns = (
            np.diff(self.bounds)[doc_indices],
            starts - self.bounds[doc_indices],
            ends - starts,
        )
        return (
            keys.view(np.int64),
            self._doc_ids[doc_indices],
            *(column.astype(np.int32) for column in line_columns),
        )


def _windows(
    doc_ids: list[int], outlines: list[bytes], min_chars: int
) -> Iterator[tuple]:
    """Yield the shortest runs of at least ``min_chars`` characters that start or end at each line.

    A document shorter than ``min_chars`` becomes a single window.
    """
    batch = _LineBatch(doc_ids, outlines)
    positions = np.arange(len(batch.chars) - 1)
    ends = np.searchsorted(batch.chars, batch.chars[:-1] + min_chars)
    yield batch.rows(positions, ends)
    starts = np.searchsorted(batch.chars, batch.chars[1:] - min_chars, "right") - 1
    is_new = ends[starts] != positions + 1
    yield batch.rows(starts[is_new], positions[is_new] + 1)
    is_short = np.diff(batch.chars[batch.bounds]) < min_chars
    yield batch.rows(batch.bounds[:-1][is_short], batch.bounds[1:][is_short])


def _short_runs(
    doc_ids: list[int], outlines: list[bytes], shapes: list[tuple[int, int]]
) -> Iterator[tuple]:
    """Yield the runs whose line and character counts match a document below the minimum window size."""
    batch = _LineBatch(doc_ids, outlines)
    for length, group in groupby(shapes, itemgetter(0)):
        starts = np.flatnonzero(
            np.isin(
                batch.chars[length:] - batch.chars[:-length],
                [chars for _, chars in group],
            )
        )
        yield batch.rows(starts, starts + length)


def _colocate_candidate_pairs(overlaps: DataFrame, outlines: DataFrame) -> DataFrame:
    """Partition and sort the candidate pairs so that they can be aligned in a single pass.

    Each group starts with the longer document (``host_id``). Each shorter document (``guest_id``) comes next,
    followed by the windows that produced the pair. Salting spreads a document with many pairs across tasks.
    """
    windows = overlaps.selectExpr(
        "if(source_lines > n_lines, source_id, doc_id) AS host_id",
        "if(source_lines > n_lines, doc_id, source_id) AS guest_id",
        f"pmod(xxhash64(guest_id), {task_count(overlaps.sparkSession)}) AS salt",
        "first",
        "length",
        "source_first",
    )
    pair_keys = windows.selectExpr(
        "host_id", "salt", "explode(array(NULL, guest_id)) AS guest_id"
    ).distinct()
    pair_keys = materialize(
        pair_keys.withColumn("doc_id", F.coalesce("guest_id", "host_id"))
    )
    joined = salted_join(
        pair_keys,
        outlines.select("doc_id", "version", "lines"),
        ["doc_id"],
        F.struct("host_id", "salt"),
    )
    return (
        joined.unionByName(windows, allowMissingColumns=True)
        .select(
            "host_id",
            "salt",
            "guest_id",
            "version",
            "lines",
            "first",
            "length",
            "source_first",
        )
        .repartition("host_id", "salt")
        .sortWithinPartitions("host_id", "salt", "guest_id", "first")
    )


def _blocks_to_spans(text: str, blocks: list[Span]) -> list[Span]:
    """Convert line blocks to character spans.

    A span includes its trailing newline, or the preceding one if it ends the text. Blank lines between two
    blocks are also included, so the result does not depend on which alignments found the blocks.
    """
    offsets = array(
        "q", accumulate((len(line) + 1 for line in text.split("\n")), initial=0)
    )
    spans: list[Span] = []
    for start_line, end_line in blocks:
        is_adjacent = spans and not text[spans[-1][1] : offsets[start_line]].strip(
            " \t\r\n"
        )
        spans.append(
            (spans.pop()[0] if is_adjacent else offsets[start_line], offsets[end_line])
        )
    return [
        (start, end) if end <= len(text) else (max(start - 1, 0), len(text))
        for start, end in spans
    ]
