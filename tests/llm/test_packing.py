import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabcast.llm.jobs import packed_pieces, resolve_tokenizer_file
from cabcast.llm.packing import MERGED_PARTITIONS, BestFitPacker, Piece, pack_documents
from cabcast.llm.tokenizing import TOKEN_TYPE, TokenEncoder
from tests.comparing import values
from tests.llm.corpora import (
    documents,
    make_line,
    make_text,
    inject_task_failures,
    with_conflicting_columns,
)

FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "'s",
        "'LL",
        "word",
        "42",
        "<|endoftext|>",
        "<|",
        "é",
        "🙂",
    ]
)


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(resolve_tokenizer_file())


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, TOKEN_TYPE).tolist()


@settings(deadline=None, max_examples=300)
@given(st.lists(FRAGMENTS | st.text(max_size=3)).map("".join))
def test_token_ids_match_tokenizers_library(encoder, ids_of, text):
    assert unpack_token_ids(encoder.encode(text)) == ids_of(text)


def test_token_ids_match_library_for_long_texts_and_character_runs(encoder, ids_of):
    for text in (
        make_text(random.Random(10), 2000).replace("a ", "a \n "),
        f"start{' ' * 200_000}end",
        "ab" * 50_000,
    ):
        assert unpack_token_ids(encoder.encode(text)) == ids_of(text)


def test_encoder_supports_other_tokenizer_types():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Some  WORDS\nhere"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert unpack_token_ids(TokenEncoder(path).encode(text)) == expected


def test_packer_uses_best_fit_window_or_evicts_fullest():
    packer = BestFitPacker(capacity=10, limit=2)
    closed_windows = list(
        packer.place(Piece(0, 0, length, length, b"") for length in (6, 7, 2, 5, 4, 10))
    )
    assert [[piece.length for piece in window.pieces] for window in closed_windows] == [
        [7, 2],
        [6, 4],
        [10],
    ]
    assert [window.room for window in packer.open] == [5]


def reference_best_fit(pieces, capacity, limit):
    """Pack ``(id, length)`` pairs using brute-force best-fit bin packing.

    Return the closed windows and the remaining open windows, the latter sorted fullest first.
    """

    def count_tokens(window):
        return sum(length for _, length in window)

    closed_windows, open_windows = [], []
    for piece in pieces:
        best_fit = max(
            (
                window
                for window in open_windows
                if count_tokens(window) + piece[1] <= capacity
            ),
            key=count_tokens,
            default=[],
        )
        open_windows = sorted(
            (window for window in open_windows if window is not best_fit),
            key=count_tokens,
            reverse=True,
        )
        if count_tokens([*best_fit, piece]) == capacity:
            closed_windows.append([*best_fit, piece])
        else:
            closed_windows += (
                [open_windows.pop(0)] if len(open_windows) == limit else []
            )
            open_windows.append([*best_fit, piece])
    return closed_windows, sorted(open_windows, key=count_tokens, reverse=True)


def test_packed_sequences_match_reference_best_fit_and_merge(spark):
    num_partitions = 2 * MERGED_PARTITIONS
    partition_size = 10
    corpus_df = spark.range(
        num_partitions * partition_size, numPartitions=num_partitions
    )
    corpus_df = corpus_df.selectExpr(
        "id AS doc_id", "repeat(' a', int(pmod(xxhash64(id), 20))) AS text"
    )
    pieces = [(doc_id, len(text) // 2 + 1) for doc_id, text in values(corpus_df)]
    expected, pending_pieces = [], []
    for partition in range(num_partitions):
        closed_windows, open_windows = reference_best_fit(
            pieces[partition * partition_size :][:partition_size], capacity=24, limit=3
        )
        expected += closed_windows
        pending_pieces += [piece for window in open_windows for piece in window]
        if (partition + 1) % MERGED_PARTITIONS == 0:
            closed_windows, open_windows = reference_best_fit(
                sorted(pending_pieces, key=lambda piece: -piece[1]),
                capacity=24,
                limit=None,
            )
            expected = expected + closed_windows + open_windows
            pending_pieces = []
    packed_df = pack_documents(
        corpus_df, resolve_tokenizer_file(), 1, sequence_length=24, open_windows=3
    ).orderBy("sequence_id")
    assert [
        [(piece.doc_id, piece.length) for piece in pieces]
        for pieces in values(packed_df, "pieces")
    ] == expected


def test_job_packs_every_token_once_with_under_one_percent_padding(
    spark, medium_dir, ids_of
):
    texts = values(
        spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id", "text"
    )
    tokens_by_doc = {
        doc_id: np.array([*ids_of(text), 1], TOKEN_TYPE) for doc_id, text in texts
    }
    pieces = packed_pieces(spark, medium_dir).collect()
    packed_token_counts = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            packed_token_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_token_counts[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert packed_token_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


def test_edge_case_rows_round_trip_despite_task_failures(spark, ids_of):
    rng = random.Random(11)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, make_line(rng, 20_000)),
    ]
    rows += [(doc_id, make_line(rng, rng.randint(1, 30))) for doc_id in range(5, 80)]
    corpus_df = inject_task_failures(
        with_conflicting_columns(documents(spark, rows), "pieces").drop("odd.name")
    ).repartition(20)
    sequences = pack_documents(
        corpus_df,
        resolve_tokenizer_file(),
        end_id=1,
        sequence_length=48,
        open_windows=2,
    ).collect()

    pieces_by_doc = defaultdict(list)
    for sequence in sequences:
        token_ids = unpack_token_ids(sequence.input_ids)
        assert len(token_ids) == sequence.n_tokens <= 48
        assert sequence.padding == (
            0 if len(token_ids).bit_count() == 1 else 48 - len(token_ids)
        )
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id].append(
                (piece.start, token_ids[piece.offset : piece.offset + piece.length])
            )
    reconstructed = {
        doc_id: [token for _, token_ids in sorted(pieces) for token in token_ids]
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert reconstructed == {
        doc_id: [*ids_of(text), 1] * rows.count((doc_id, text)) for doc_id, text in rows
    }
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_file(), end_id=1
        ).collect()
        == []
    )
