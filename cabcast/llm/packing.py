"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Each partition's documents are read once, in order, with a bounded number of open bins. A piece goes into
the bin with the tightest fit; if none fits, a new bin is opened, emitting the fullest when at the limit. Bins
still open at the end are merged across small groups of adjacent partitions. Only those bins are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, chain, count, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.llm.batches import map_partitions, text_or_empty
from cabcast.llm.tokenizing import TOKEN_TYPE, TokenEncoder
from cabcast.operators.lookup import materialize_lookup
from cabcast.sources.workspace import materialize

SEQUENCE_LENGTH = 2048
MAX_OPEN_BINS = 128
MERGED_PARTITIONS = 16
# A sequence id is the partition number followed by a counter of this many bits.
# Counters for merged sequences start at the midpoint of that range.
_COUNTER_BITS = 32
_SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, input_ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


class Piece(NamedTuple):
    """A slice of ``length`` token ids from a document, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass
class SequenceBin:
    """A sequence being packed. ``room`` is its remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)


class BestFitPacker:
    """Packs pieces into bins of ``capacity`` tokens, keeping at most ``limit`` bins open (unbounded if None)."""

    def __init__(self, capacity: int, limit: int | None):
        self.capacity = capacity
        self.limit = limit
        self.open: list[SequenceBin] = []

    def place(self, pieces: Iterable[Piece]) -> Iterator[SequenceBin]:
        """Pack the pieces in order and yield each bin as it closes. ``open`` stays sorted, fullest first."""
        remaining_capacity = attrgetter("room")
        for piece in pieces:
            best_index = bisect_left(self.open, piece.length, key=remaining_capacity)
            seq_bin = (
                self.open.pop(best_index)
                if best_index < len(self.open)
                else SequenceBin(self.capacity)
            )
            seq_bin.pieces.append(piece)
            seq_bin.room -= piece.length
            if not seq_bin.room:
                yield seq_bin
                continue
            if len(self.open) == self.limit:
                yield self.open.pop(0)
            insort(self.open, seq_bin, key=remaining_capacity)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    open_windows: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and return one row per packed sequence.

    ``input_ids`` holds the sequence's ``n_tokens`` token ids as little-endian uint32 values, and ``pieces``
    records which slice of which ``doc_id`` is stored at each ``offset``. ``padding`` is the number of tokens
    a loader adds to reach ``sequence_length``, or zero if ``n_tokens`` is a power of two. ``sequence_id``
    is unique and follows input order, with gaps; for a table read directly from files, that is the order
    in which it was written. The result depends on how the input is partitioned.

    Only documents longer than a sequence are split, into full sequences plus a remainder. When choosing a
    bin to fill or emit, ties go to the bin that reached that fill level first. A null or empty text yields
    only ``end_id``. Duplicate rows and rows with a null id are packed normally, other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    if sequence_length < 1 or open_windows < 1:
        raise ValueError("sequence_length and open_windows must be positive")
    encoder = TokenEncoder(tokenizer_file)
    eos_bytes = np.array(end_id, TOKEN_TYPE).tobytes()

    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for partition_key, partition_rows in groupby(rows, itemgetter(0)):
            packer = BestFitPacker(sequence_length, open_windows)
            sequence_ids = count()
            for _, doc_id, text in partition_rows:
                for seq_bin in packer.place(
                    _split_document(
                        doc_id, encoder.encode(text) + eos_bytes, sequence_length
                    )
                ):
                    yield *_to_sequence_row(
                        next(sequence_ids), seq_bin
                    ), partition_key, False
            for seq_bin in packer.open:
                yield *_to_sequence_row(
                    next(sequence_ids), seq_bin
                ), partition_key, True

    def merge_leftovers(rows: Iterator[tuple]) -> Iterator[tuple]:
        for last_partition, leftovers in groupby(rows, itemgetter(0)):
            pieces = [
                piece
                for _, input_ids, metadata in leftovers
                for piece in _unpack_pieces(input_ids, metadata)
            ]
            packer = BestFitPacker(sequence_length, None)
            bins = chain(
                packer.place(sorted(pieces, key=attrgetter("length"), reverse=True)),
                packer.open,
            )
            yield from map(
                _to_sequence_row,
                count((2 * last_partition + 1) << (_COUNTER_BITS - 1)),
                bins,
            )

    texts = documents.select(
        _partition_key(documents),
        F.col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
    )
    # Materialize so that texts are tokenized once and a retried task cannot produce output inconsistent with the merge.
    staged = materialize(
        map_partitions(
            texts,
            pack_partition,
            f"{_SEQUENCES_SCHEMA}, key string, is_leftover boolean",
        )
    )
    partition_ids = (
        staged.select("key")
        .distinct()
        .selectExpr("key", "row_number() OVER (ORDER BY key) - 1L AS number")
    )
    packed = staged.join(materialize_lookup(partition_ids), "key")
    packed = packed.withColumn(
        "sequence_id", F.expr(f"shiftleft(number, {_COUNTER_BITS}) + sequence_id")
    )
    last_partition = F.expr(
        f"(number div {MERGED_PARTITIONS} + 1) * {MERGED_PARTITIONS} - 1"
    )
    grouped = (
        packed.filter("is_leftover")
        .withColumn("last", last_partition)
        .repartition("last")
    )
    leftovers = grouped.sortWithinPartitions("last", "sequence_id").select(
        "last", "input_ids", "pieces"
    )
    closed = packed.filter("NOT is_leftover").drop("key", "number", "is_leftover")
    padding = F.expr(f"if(bit_count(n_tokens) = 1, 0, {sequence_length} - n_tokens)")
    return closed.union(
        map_partitions(leftovers, merge_leftovers, _SEQUENCES_SCHEMA)
    ).withColumn("padding", padding)


def build_piece_index(sequences: DataFrame) -> DataFrame:
    """Return one row per ``pack_documents`` piece, with its document and sequence offsets and the CRC-32 of its ids."""
    bytes_per_token = TOKEN_TYPE.itemsize
    return sequences.selectExpr(
        "sequence_id", "input_ids", "inline(pieces)"
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        f"crc32(substring(input_ids, {bytes_per_token} * offset + 1, {bytes_per_token} * length)) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _partition_key(documents: DataFrame) -> Column:
    """Return a partition key that sorts in table order.

    Direct file scans use the file path and block offset, because Spark assigns file splits to partitions by size.
    """
    if (
        documents.inputFiles()
        and documents._jdf.queryExecution().analyzed().children().isEmpty()
    ):
        metadata = documents.metadataColumn("_metadata")
        path = metadata["file_path"]
        return F.format_string(
            "%05d %s %019d", F.length(path), path, metadata["file_block_start"]
        ).alias("key")
    return F.format_string("%010d", F.spark_partition_id()).alias("key")


def _split_document(doc_id: int | None, ids: bytes, capacity: int) -> Iterator[Piece]:
    n_tokens = len(ids) // TOKEN_TYPE.itemsize
    for start in range(0, n_tokens, capacity):
        yield Piece(
            doc_id,
            start,
            min(capacity, n_tokens - start),
            n_tokens,
            _slice_token_ids(ids, start, capacity),
        )


def _to_sequence_row(sequence_id: int, window: SequenceBin) -> tuple:
    *offsets, n_tokens = accumulate(
        (piece.length for piece in window.pieces), initial=0
    )
    piece_metadata = [
        (*piece[:-1], offset) for piece, offset in zip(window.pieces, offsets)
    ]
    return (
        sequence_id,
        n_tokens,
        b"".join(piece.ids for piece in window.pieces),
        piece_metadata,
    )


def _unpack_pieces(input_ids: bytes, piece_metadata: list[dict]) -> Iterator[Piece]:
    for piece in piece_metadata:
        ids = _slice_token_ids(input_ids, piece["offset"], piece["length"])
        yield Piece(
            piece["doc_id"], piece["start"], piece["length"], piece["doc_tokens"], ids
        )


def _slice_token_ids(ids: bytes, start: int, length: int) -> bytes:
    return ids[start * TOKEN_TYPE.itemsize : (start + length) * TOKEN_TYPE.itemsize]
