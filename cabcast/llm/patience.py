"""Patience diff whose cost scales with the shorter sequence once the longer one is indexed."""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from functools import cached_property

# A run of matching items: (start in the old sequence, start in the new sequence, length).
Run = tuple[int, int, int]


class IndexedSequence:
    """A sequence with an inverted index of item positions, built once and reused across alignments."""

    def __init__(self, items: Sequence[Hashable]):
        self.items = items

    def places(self, item: Hashable, start: int, end: int) -> memoryview:
        """Return the positions of ``item`` in ``[start, end)``."""
        positions = memoryview(self._index.get(item, b""))
        return positions[bisect_left(positions, start) : bisect_left(positions, end)]

    @cached_property
    def _index(self) -> dict[Hashable, array]:
        index = defaultdict(lambda: array("i"))
        for position, item in enumerate(self.items):
            index[item].append(position)
        return index


def find_aligned_runs(old: IndexedSequence, new: IndexedSequence) -> Iterator[Run]:
    """Yield the matching runs found by patience diff, in ascending order in both sequences, merging adjacent runs.

    Common prefixes and suffixes are matched first. The longest common subsequence of items that are unique
    on both sides then provides anchors, and the gaps between anchors are aligned in the same way.
    """
    old_start = new_start = length = 0
    for old_pos, new_pos, match_length in _iter_matches(old, new):
        if (old_pos, new_pos) == (old_start + length, new_start + length):
            length += match_length
        elif match_length:
            if length:
                yield old_start, new_start, length
            old_start = old_pos
            new_start = new_pos
            length = match_length
    if length:
        yield old_start, new_start, length


def common_prefix_length(old: Sequence[Hashable], new: Sequence[Hashable]) -> int:
    """Return the length of the longest common prefix of the two sequences."""
    mismatches = (
        position
        for position, (left, right) in enumerate(zip(old, new))
        if left != right
    )
    return next(mismatches, min(len(old), len(new)))


def _iter_matches(old: IndexedSequence, new: IndexedSequence) -> Iterator[Run]:
    """Yield the common prefix of each pair of ranges, in order.

    Within a gap, every range except the first starts with an anchor or the common suffix.
    """
    stack = [iter([(0, len(old.items), 0, len(new.items))])]
    while stack:
        if (ranges := next(stack[-1], None)) is None:
            stack.pop()
            continue
        old_start, old_end, new_start, new_end = ranges
        prefix_len = common_prefix_length(
            old.items[old_start:old_end], new.items[new_start:new_end]
        )
        yield old_start, new_start, prefix_len
        if old_start + prefix_len < old_end and new_start + prefix_len < new_end:
            stack.append(
                _split_at_anchors(
                    old,
                    new,
                    old_start + prefix_len,
                    old_end,
                    new_start + prefix_len,
                    new_end,
                )
            )


def _split_at_anchors(
    old: IndexedSequence,
    new: IndexedSequence,
    old_start: int,
    old_end: int,
    new_start: int,
    new_end: int,
) -> Iterator[tuple[int, int, int, int]]:
    """Split a pair of ranges at each anchor and at the common suffix.

    Anchors pair items that are unique on both sides or, if there are none, the n-th occurrences of repeated items.
    """
    suffix_len = common_prefix_length(
        old.items[old_start:old_end][::-1], new.items[new_start:new_end][::-1]
    )
    old_stop = old_end - suffix_len
    new_stop = new_end - suffix_len
    unique, repeated = ((array("i"), array("i")) for _ in range(2))
    for item in set(
        min(old.items[old_start:old_stop], new.items[new_start:new_stop], key=len)
    ):
        matches = old.places(item, old_start, old_stop), new.places(
            item, new_start, new_stop
        )
        for anchors, positions in zip(
            unique if len(matches[0]) == len(matches[1]) == 1 else repeated, matches
        ):
            anchors.extend(positions[: min(map(len, matches))])
    old_positions, new_positions = unique if unique[0] else repeated
    for anchor in _longest_increasing_subsequence(old_positions, new_positions):
        yield old_start, old_positions[anchor], new_start, new_positions[anchor]
        old_start = old_positions[anchor]
        new_start = new_positions[anchor]
    if old_positions:
        yield old_start, old_stop, new_start, new_stop
    yield old_stop, old_end, new_stop, new_end


def _longest_increasing_subsequence(
    old_positions: Sequence[int], new_positions: Sequence[int]
) -> Sequence[int]:
    """Return the indices of the longest chain of pairs that increases in both positions, using patience sorting."""
    pile_tops = array("i")
    predecessors = array("i", [-1]) * len(old_positions)
    for index in sorted(range(len(old_positions)), key=old_positions.__getitem__):
        pile = bisect_left(
            pile_tops, new_positions[index], key=new_positions.__getitem__
        )
        predecessors[index] = pile_tops[pile - 1] if pile else -1
        pile_tops[pile : pile + 1] = array("i", [index])
    for pile in range(len(pile_tops) - 1, 0, -1):
        pile_tops[pile - 1] = predecessors[pile_tops[pile]]
    return pile_tops
