"""Document fingerprints from polynomial prefix hashes.

For each prefix of a text, the prefix array holds the sum of its code points times the powers of a base,
modulo two primes. The hash of any span is the difference of two entries, so spans are compared in
constant time, and the longest common extension of two offsets is found by binary search. The arrays
are 16 times the size of the text and take one pass to build, so tasks recompute them instead of storing them.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.batches import map_values, text_or_empty, with_struct_fields

# Two primes below 2**32 and a base for each. Different spans collide in both with probability about 2**-64.
_MODULI = (4294967291, 4294967279)
_BASES = (2654435761, 2246822519)
# Matching code points needed to realign two texts after a mismatch. Shorter matches may be coincidental.
RESYNC_CHARS = 16
_COMPARISON_TYPE = "struct<fingerprint: string, common_prefix: bigint, common_suffix: bigint, likeness: double>"


class PrefixHashes:
    """Prefix hash arrays for one text. Offsets are zero-based, and offsets and lengths are in code points."""

    def __init__(self, text: str, powers: np.ndarray):
        """Build the prefix arrays. ``powers`` must come from ``base_powers`` for at least ``len(text)``."""
        self.length = len(text)
        self._powers = powers
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) + 1
        self._sums = np.zeros((len(_MODULI), self.length + 1), np.uint64)
        for sums, power_row, modulus in zip(self._sums, powers, _MODULI):
            np.cumsum(codes * power_row[: self.length] % modulus, out=sums[1:])

    def fingerprint(self) -> str:
        """Return the length and both hashes of the full text as 24 hex digits."""
        hashes = (
            total % modulus
            for total, modulus in zip(self._sums[:, -1].tolist(), _MODULI)
        )
        return "".join(f"{value:08x}" for value in (self.length, *hashes))

    def spans_equal(
        self, start: int, other: "PrefixHashes", other_start: int, length: int
    ) -> bool:
        """Return whether the ``length`` code points at ``start`` equal those of ``other`` at ``other_start``."""
        # Multiply each span's sum by the power at the other's start to align exponents without a modular inverse.
        return all(
            self._span_sum(hash_idx, start, length)
            * other._powers.item(hash_idx, other_start)
            % modulus
            == other._span_sum(hash_idx, other_start, length)
            * self._powers.item(hash_idx, start)
            % modulus
            for hash_idx, modulus in enumerate(_MODULI)
        )

    def extension_right(
        self, start: int, other: "PrefixHashes", other_start: int
    ) -> int:
        """Return the length of the longest match starting at the two offsets."""
        max_length = min(self.length - start, other.length - other_start)
        return _bisect_match_length(
            max_length,
            lambda length: self.spans_equal(start, other, other_start, length),
        )

    def extension_left(self, end: int, other: "PrefixHashes", other_end: int) -> int:
        """Return the length of the longest match ending just before the two offsets."""
        return _bisect_match_length(
            min(end, other_end),
            lambda length: self.spans_equal(
                end - length, other, other_end - length, length
            ),
        )

    def span_keys(self, start: int, end: int, length: int) -> np.ndarray:
        """Return a 32-bit hash of each span of ``length`` between ``start`` and ``end``.

        Hashes are comparable across texts built with the same ``powers``.
        """
        sums = self._sums[0, start : end + 1]
        scales = self._powers[0, ::-1][start : end + 1 - length]
        return (
            (sums[length:] - sums[:-length]) % _MODULI[0] * scales % _MODULI[0]
        ).astype(np.uint32)

    def _span_sum(self, hash_idx: int, start: int, length: int) -> int:
        return self._sums.item(hash_idx, start + length) - self._sums.item(
            hash_idx, start
        )


def base_powers(length: int) -> np.ndarray:
    """Compute powers 0 through at least ``length`` of each base by repeated doubling."""
    moduli = np.array([_MODULI], np.uint64).T
    step = np.array([_BASES], np.uint64).T
    powers = np.ones_like(step)
    while powers.shape[1] <= length:
        powers = np.hstack([powers, powers * step % moduli])
        step = step * step % moduli
    return powers


def fingerprint_texts(
    documents: DataFrame, compare_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a ``fingerprint`` of the full ``text``, and a ``<name>_match`` for each text column in ``compare_cols``.

    Each match struct holds the other text's ``fingerprint``, the lengths of the ``common_prefix`` and the
    non-overlapping ``common_suffix``, and ``likeness``: the fraction of the longer text covered by the prefix,
    the suffix and the in-order matches of at least ``RESYNC_CHARS`` between them. Identical texts have equal
    fingerprints and a likeness of 1. Null text is treated as empty. Rows are processed independently, so ids,
    duplicate rows and empty input need no special handling. Existing columns with the same names are replaced.
    """

    def fingerprint_batch(rows: list[list[str]]) -> list[tuple]:
        powers = base_powers(max(len(text) for texts in rows for text in texts))
        results = []
        for text, *others in rows:
            hashes = PrefixHashes(text, powers)
            results.append(
                (
                    hashes.fingerprint(),
                    *(_compare_texts(hashes, PrefixHashes(t, powers)) for t in others),
                )
            )
        return results

    texts = F.array(*(text_or_empty(name) for name in ("text", *compare_cols)))
    fields = [
        "fingerprint string",
        *(f"`{name}_match` {_COMPARISON_TYPE}" for name in compare_cols),
    ]
    return with_struct_fields(
        documents, map_values(texts, fingerprint_batch, ", ".join(fields))
    )


def probe_spans(pairs: DataFrame) -> DataFrame:
    """Evaluate each row's ``probes`` against its ``text`` and ``other_text``, adding an ``answers`` column.

    A probe is a struct of ``start``, ``other_start`` and ``length``. Its result holds whether the two
    spans are ``equal``, and the match lengths to the ``left`` and ``right`` of the start offsets. A span that
    extends past the end of its text is never equal. The result is null if the probe contains a null or negative
    value, or starts beyond the end of a text. Null texts and null probe lists are treated as empty.
    """

    def evaluate_batch(rows: list[dict]) -> list[list]:
        powers = base_powers(max(len(text) for row in rows for text in row["texts"]))
        results = []
        for row in rows:
            hashes, other = (PrefixHashes(text, powers) for text in row["texts"])
            results.append(
                [
                    probe and _evaluate_probe(hashes, other, **probe)
                    for probe in row["probes"] or ()
                ]
            )
        return results

    inputs = F.struct(
        F.array(text_or_empty("text"), text_or_empty("other_text")).alias("texts"),
        "probes",
    )
    answers = map_values(
        inputs,
        evaluate_batch,
        "array<struct<equal: boolean, left: bigint, right: bigint>>",
    )
    return pairs.withColumn("answers", answers)


def _compare_texts(
    hashes: PrefixHashes, other: PrefixHashes
) -> tuple[str, int, int, float]:
    min_length, max_length = sorted((hashes.length, other.length))
    prefix = hashes.extension_right(0, other, 0)
    suffix = min(
        hashes.extension_left(hashes.length, other, other.length), min_length - prefix
    )
    matched = prefix + suffix + _count_interior_matches(hashes, other, prefix, suffix)
    return (
        other.fingerprint(),
        prefix,
        suffix,
        matched / max_length if max_length else 1.0,
    )


def _count_interior_matches(
    hashes: PrefixHashes, other: PrefixHashes, prefix: int, suffix: int
) -> int:
    """Count matching code points between the prefix and suffix, skipping as few as possible after each mismatch."""
    end = hashes.length - suffix
    other_end = other.length - suffix
    if min(end, other_end) - prefix < RESYNC_CHARS:
        return 0
    keys = hashes.span_keys(prefix, end, RESYNC_CHARS)
    other_keys = other.span_keys(prefix, other_end, RESYNC_CHARS)
    sorted_keys = np.sort(keys)
    other_sorted_keys = np.sort(other_keys)
    common_keys = sorted_keys[_isin_sorted(sorted_keys, other_sorted_keys)]
    if not len(common_keys):
        return 0
    anchors = _find_anchors(keys, common_keys, prefix)
    other_offsets_by_key = defaultdict(list)
    for offset, key in _find_anchors(other_keys, common_keys, prefix):
        other_offsets_by_key[key].append(offset)

    def find_next_match(pos: int, other_pos: int) -> tuple[int, int] | None:
        best = None
        for anchor_idx in range(bisect_left(anchors, (pos,)), len(anchors)):
            offset, key = anchors[anchor_idx]
            if best and offset + other_pos >= sum(best):
                break
            other_offsets = other_offsets_by_key[key]
            for other_idx in range(
                bisect_left(other_offsets, other_pos), len(other_offsets)
            ):
                if best and offset + other_offsets[other_idx] >= sum(best):
                    break
                if hashes.spans_equal(
                    offset, other, other_offsets[other_idx], RESYNC_CHARS
                ):
                    best = offset, other_offsets[other_idx]
        return best

    matched, pos, other_pos = 0, prefix, prefix
    while next_match := find_next_match(pos, other_pos):
        pos, other_pos = next_match
        length = min(
            hashes.extension_right(pos, other, other_pos),
            end - pos,
            other_end - other_pos,
        )
        matched, pos, other_pos = matched + length, pos + length, other_pos + length
    return matched


def _isin_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return sorted_keys.take(sorted_keys.searchsorted(keys), mode="clip") == keys


def _find_anchors(
    keys: np.ndarray, common_keys: np.ndarray, start: int
) -> list[tuple[int, int]]:
    """Return ``(offset, key)`` for each span whose key is in ``common_keys``, which must be sorted."""
    indices = np.flatnonzero(_isin_sorted(keys, common_keys))
    return list(zip((indices + start).tolist(), keys[indices].tolist()))


def _evaluate_probe(
    hashes: PrefixHashes,
    other: PrefixHashes,
    start: int | None,
    other_start: int | None,
    length: int | None,
) -> tuple[bool, int, int] | None:
    if None in (start, other_start, length) or min(start, other_start, length) < 0:
        return None
    max_length = min(hashes.length - start, other.length - other_start)
    if max_length < 0:
        return None
    is_equal = length <= max_length and hashes.spans_equal(
        start, other, other_start, length
    )
    return (
        is_equal,
        hashes.extension_left(start, other, other_start),
        hashes.extension_right(start, other, other_start),
    )


def _bisect_match_length(max_length: int, is_match: Callable[[int], bool]) -> int:
    """Binary search for the longest match up to ``max_length``, assuming all shorter lengths also match."""
    return bisect_left(
        range(1, max_length + 1), True, key=lambda length: not is_match(length)
    )
