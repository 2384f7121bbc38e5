"""Tokenize texts and extract tagger features from token shapes, neighbouring tokens and the containing file.

A token is a run of letters and digits, or any other single non-blank character. A string is a sequence of
tokens joined only by ``+ / _ . -``, such as a complete key. The shape of a token or string encodes its
character classes, its approximate length, and how often the character class changes.
"""

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np

from cabcast.llm.crf import TokenSequence

SHAPE_OFFSETS = (-2, -1, 0, 1)
WORD_OFFSETS = (-4, -3, -2, -1, 0, 1, 2)
# Words are identified by a lowercased suffix of this length, so "dbPassword" maps to "password".
_WORD_CHARS = 8
# Separate texts with enough newlines to cover the largest feature offset, so features never leak across texts.
_PADDING = "\n" * max(map(abs, WORD_OFFSETS))
_CHARS_AT_ONCE, _TOKENS_AT_ONCE = 1 << 17, 1 << 13
# Enough for a batch of typical texts. Chunks beyond this limit are recomputed on every pass.
_MAX_CACHED_CHUNKS = 10
_END_OF_STRING = re.compile("[^A-Za-z0-9\u00c0-\u1fff+/_.-]")

_HEX_LETTER, _LOWER, _UPPER, _DIGIT, _FOREIGN, _JOINER, _SYMBOL = (
    1 << bit for bit in range(7)
)
_CHAR_CLASSES = np.full(0x2001, _SYMBOL, np.uint8)
_CHAR_CLASSES[0xC0:0x2000] = _FOREIGN
for _chars, _kind in {
    string.ascii_lowercase: _LOWER,
    "abcdef": _HEX_LETTER,
    string.ascii_uppercase: _UPPER,
    string.digits: _DIGIT,
    "+/_.-": _JOINER,
    " \t\r": 0,
}.items():
    _CHAR_CLASSES[list(_chars.encode())] = _kind

_LENGTH_BAND = np.searchsorted([2, 4, 6, 9, 13, 19, 28], np.arange(29), "right")
_CHANGE_BANDS, _FILE_KINDS = 3, 27
_NUM_SHAPES = _SYMBOL * (_LENGTH_BAND[-1] + 1) * _CHANGE_BANDS


class Described(NamedTuple):
    """Attributes of a token sequence, stored as parallel arrays with one entry per token."""

    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    kinds: np.ndarray
    shapes: np.ndarray
    strings: np.ndarray

    @classmethod
    def joined(cls, chunks: Iterable["Described"]) -> "Described":
        return cls(*map(np.concatenate, zip(*chunks)))

    @property
    def is_break(self) -> np.ndarray:
        return self.words == ord("\n")

    def part(self, start: int, stop: int | None = None) -> "Described":
        return Described(*(array[start:stop] for array in self))


class Tokens:
    """A batch of texts as a single token sequence. ``offsets`` holds the code point offset of each text.

    Attributes are extracted in chunks, so a long text takes more time but little extra memory.
    """

    def __init__(self, texts: Sequence[str]):
        self.offsets = np.cumsum(
            [len(_PADDING), *(len(text) + len(_PADDING) for text in texts)]
        )
        self._text = _PADDING.join(["", *texts, ""])
        self._cuts = list(pairwise(_cuts(self._text)))
        self._kept = [
            _extract_token_attributes(self._text, *bounds)
            for bounds in self._cuts[:_MAX_CACHED_CHUNKS]
        ]

    @staticmethod
    def feature_count(vocabulary: np.ndarray) -> int:
        return sum(_template_sizes(vocabulary))

    def described(self) -> Described:
        """Return the attributes of all tokens, concatenated across chunks."""
        return Described.joined(self._pieces())

    def spans(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert ascending first and last token indices to start and end character offsets."""
        starts, ends, token_offset = [], [], 0
        for chunk in self._pieces():
            bounds = (token_offset, token_offset + len(chunk.starts))
            starts.append(
                chunk.starts[
                    first_indices[slice(*first_indices.searchsorted(bounds))]
                    - token_offset
                ]
            )
            ends.append(
                chunk.ends[
                    last_indices[slice(*last_indices.searchsorted(bounds))]
                    - token_offset
                ]
            )
            if (token_offset := bounds[1]) > last_indices.max(initial=0):
                break
        return np.concatenate(starts), np.concatenate(ends)

    def chain(
        self, vocabulary: np.ndarray, block_tokens: int = _TOKENS_AT_ONCE
    ) -> Iterator[TokenSequence]:
        """Yield token features in blocks. ``vocabulary`` must be sorted; out-of-vocabulary words share one id."""
        template_offsets = np.cumsum([0, *_template_sizes(vocabulary)])
        file_kinds = self._file_kinds()
        context_size = len(_PADDING)
        for padded_block in self._blocks(block_tokens):
            block = padded_block.part(context_size, -context_size)
            positions = np.searchsorted(vocabulary, padded_block.words)
            word_ids = (positions + 1) * (
                np.append(vocabulary, np.uint64(0))[positions] == padded_block.words
            )
            size = len(block.starts)
            templates = [
                *(
                    padded_block.shapes[context_size + offset :][:size]
                    for offset in SHAPE_OFFSETS
                ),
                *(word_ids[context_size + offset :][:size] for offset in WORD_OFFSETS),
                block.strings,
                file_kinds[self.offsets[1:].searchsorted(block.starts, "right")]
                * 2
                * _SYMBOL
                + block.kinds,
            ]
            yield TokenSequence(
                np.array(templates) + template_offsets[:-1, None], block.is_break
            )

    def _pieces(self) -> Iterator[Described]:
        return chain(
            self._kept,
            (
                _extract_token_attributes(self._text, *bounds)
                for bounds in self._cuts[len(self._kept) :]
            ),
        )

    def _blocks(self, size: int) -> Iterator[Described]:
        """Yield blocks of at most ``size`` tokens, plus enough context on each side for the largest feature offset."""
        buffer = padding = _extract_token_attributes(_PADDING, 0, len(_PADDING))
        for chunk in chain(self._pieces(), [padding]):
            buffer = Described.joined([buffer, chunk])
            while len(buffer.starts) >= (1 if chunk is padding else size) + 2 * len(
                _PADDING
            ):
                yield buffer.part(0, size + 2 * len(_PADDING))
                buffer = buffer.part(size)

    def _file_kinds(self) -> np.ndarray:
        """Categorize how code-like or data-like each text is by binning its newline, symbol and digit token ratios."""
        cumulative_counts = 0
        for chunk in self._pieces():
            masks = (
                slice(None),
                chunk.is_break,
                chunk.kinds == _SYMBOL,
                chunk.kinds & _DIGIT > 0,
            )
            cumulative_counts += np.array(
                [chunk.starts[mask].searchsorted(self.offsets[1:]) for mask in masks]
            )
        padded_tokens, newlines, symbols, numbers = np.diff(
            cumulative_counts, prepend=0
        )
        padding = len(_PADDING) * (1 + (np.arange(len(newlines)) == 0))
        tokens = np.maximum(padded_tokens - padding, 1)
        bins = (
            np.digitize(count / tokens, [0.03, 0.15])
            for count in (newlines - padding, symbols - newlines, numbers)
        )
        return np.ravel_multi_index(tuple(bins), (3, 3, 3))


def _template_sizes(vocabulary: np.ndarray) -> list[int]:
    shape_sizes = [2 * _NUM_SHAPES] * len(SHAPE_OFFSETS)
    word_sizes = [len(vocabulary) + 1] * len(WORD_OFFSETS)
    return [*shape_sizes, *word_sizes, 2 * _NUM_SHAPES, _FILE_KINDS * 2 * _SYMBOL]


def _cuts(text: str) -> Iterator[int]:
    """Yield chunk boundaries, including both ends of the text, without splitting a string of joined tokens."""
    yield (position := 0)
    while position < len(text):
        delimiter = _END_OF_STRING.search(text, position + _CHARS_AT_ONCE)
        yield (position := delimiter.end() if delimiter else len(text))


def _extract_token_attributes(text: str, offset: int, stop: int) -> Described:
    chunk = text[offset:stop]
    code_points = np.frombuffer(
        f"{' ' * _WORD_CHARS}{chunk} ".encode("utf-32-le"), "<u4"
    )
    classes = _CHAR_CLASSES.take(code_points, mode="clip")
    in_word = (classes > 0) & (classes < _JOINER)
    is_boundary = ~(in_word[1:] & in_word[:-1])
    starts, ends = (
        np.flatnonzero(is_boundary & (side > 0)) + 1
        for side in (classes[1:], classes[:-1])
    )
    lengths = ends - starts
    class_masks = np.bitwise_or.reduceat(classes, starts)
    cases = classes & (_UPPER | _DIGIT)
    changes = np.add.reduceat(
        (cases[1:] != cases[:-1]) & ~is_boundary, starts, dtype=np.int64
    )

    lowered = np.minimum(code_points, 0xFF).astype(np.uint8) | (
        classes == _UPPER
    ) * np.uint8(0x20)
    suffixes = np.ndarray(
        len(code_points) - _WORD_CHARS + 1, "<u8", lowered, strides=(1,)
    )
    words = suffixes[ends - _WORD_CHARS] >> (
        8 * np.maximum(_WORD_CHARS - lengths, 0)
    ).astype(np.uint64)

    no_space_before = (classes[starts - 1] > 0) & (code_points[starts - 1] != ord("\n"))
    no_space_before[:1] |= (starts[:1] == _WORD_CHARS) & (
        text[offset - 1] not in " \t\r\n"
    )
    # Words never contain a joiner, so those shape ids are reused for single-character symbols and joiners.
    shapes = np.where(
        class_masks < _JOINER,
        _encode_shape(class_masks, lengths, changes),
        _NUM_SHAPES // 2 + lowered[starts].astype(np.intp),
    )
    is_string_start = (class_masks == _SYMBOL) | (classes[starts - 1] % _SYMBOL == 0)
    string_starts = np.flatnonzero(is_string_start)
    sums = (np.add.reduceat(values, string_starts) for values in (lengths, changes))
    string_shapes = _encode_shape(
        np.bitwise_or.reduceat(class_masks % _SYMBOL, string_starts), *sums
    )[is_string_start.cumsum() - 1]
    flagged = (
        (2 * shape + flag).astype(np.uint16)
        for shape, flag in ((shapes, no_space_before), (string_shapes, is_string_start))
    )
    return Described(
        starts + (offset - _WORD_CHARS),
        ends + (offset - _WORD_CHARS),
        words,
        class_masks,
        *flagged,
    )


def _encode_shape(
    class_masks: np.ndarray, lengths: np.ndarray, changes: np.ndarray
) -> np.ndarray:
    base_shapes = class_masks.astype(np.intp) * (
        _LENGTH_BAND[-1] + 1
    ) + _LENGTH_BAND.take(lengths, mode="clip")
    return (
        base_shapes * _CHANGE_BANDS
        + (changes > 1)
        + ((changes > 2) & (changes > 0.3 * lengths))
    )
