"""A support vector machine (SVM) over text windows, using a subsequence string kernel and Nystroem landmarks.

The kernel follows Lodhi et al., "Text Classification using String Kernels" (2002): similarity is measured
by shared subsequences, each decayed by the number of characters it skips. Here a subsequence may skip at
most ``MAX_SKIPS`` characters in total, and spaces are ordinary characters. The SVM is restricted to the span
of a few landmark strings (Williams and Seeger, 2001). This is linear in the subsequence features, so it reduces
to one weight per subsequence, and all windows of a text are scored in one pass regardless of the landmark count.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np

ORDERS = (3, 4)
MAX_SKIPS = 2
SKIP_DECAY = 0.5
WINDOW_CHARS = 14
LANDMARK_CHARS = 6
# Margin of a window that matches no landmark. Fixed because fitting it on hard examples alone would push it to 0.
BIAS = -1.75
# Separator between texts. Subsequences never contain a newline, so no window sees the texts on both sides.
WINDOW_PADDING = "\n" * WINDOW_CHARS

_CHARS_AT_ONCE = 1 << 14
_STRING_BATCH_SIZE = 256
_NEWTON_STEPS = 30
# Keeps the system solvable when landmarks are linearly dependent.
_JITTER = 1e-4
# Weights are quantized to multiples of this so that a margin does not depend on the other texts in the batch.
_WEIGHT_UNIT = 2.0**-22
# Character offsets relative to the start of a subsequence, for each length starting from 1.
_PATTERNS = [
    [(0, *rest) for rest in combinations(range(1, length + MAX_SKIPS), length - 1)]
    for length in range(1, max(ORDERS) + 1)
]


class SubsequenceAutomaton:
    """An automaton that maps landmark subsequences to ids starting at 1. Unknown subsequences map to 0."""

    def __init__(self, landmarks: Sequence[str]):
        alphabet = sorted(map(ord, set("".join(landmarks)) - set(WINDOW_PADDING)))
        self._symbols = np.zeros(max(alphabet, default=0) + 2, np.intp)
        self._symbols[alphabet] = range(1, len(alphabet) + 1)
        self._width = len(alphabet) + 1
        self._moves = np.zeros(0, np.int32)
        self.count = self._width
        symbols = self._read(WINDOW_PADDING.join(landmarks))
        states = {(0,): symbols[: -len(WINDOW_PADDING)]}
        for patterns in _PATTERNS[1:]:
            transitions = {
                pattern: self._cells(states[pattern[:-1]], symbols, pattern[-1])
                for pattern in patterns
            }
            new_transitions = np.unique(np.concatenate(list(transitions.values())))
            new_transitions = new_transitions[
                (new_transitions >= self._width) & (new_transitions % self._width > 0)
            ]
            self._moves = np.pad(
                self._moves, (0, self.count * self._width - len(self._moves))
            )
            self._moves[new_transitions] = self.count + np.arange(len(new_transitions))
            self.count += len(new_transitions)
            states = {
                pattern: self._moves[indices]
                for pattern, indices in transitions.items()
            }

    def find(self, text: str) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each offset pattern's span, its skip count, and the subsequence id at every start position."""
        symbols = self._read(text)
        states = {(0,): symbols[: len(text)]}
        for length, patterns in enumerate(_PATTERNS[1:], 2):
            states = {
                pattern: self._moves.take(
                    self._cells(states[pattern[:-1]], symbols, pattern[-1])
                )
                for pattern in patterns
            }
            if length in ORDERS:
                yield from (
                    (pattern[-1] + 1, pattern[-1] + 1 - length, ids)
                    for pattern, ids in states.items()
                )

    def features(
        self, strings: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features as (subsequence id, string index, value) arrays, sorted by subsequence id."""
        string_ids = np.repeat(
            np.arange(len(strings)),
            [len(string) + len(WINDOW_PADDING) for string in strings],
        )
        flat_indices, decays = [], []
        for _, skips, subsequence_ids in self.find(WINDOW_PADDING.join(strings)):
            positions = np.flatnonzero(subsequence_ids)
            flat_indices.append(
                subsequence_ids[positions].astype(np.int64) * len(strings)
                + string_ids[positions]
            )
            decays.append(np.full(len(positions), SKIP_DECAY**skips))
        unique_indices, inverse = np.unique(
            np.concatenate(flat_indices), return_inverse=True
        )
        return *np.divmod(unique_indices, max(len(strings), 1)), np.bincount(
            inverse, np.concatenate(decays)
        )

    def _read(self, text: str) -> np.ndarray:
        return self._symbols.take(
            np.frombuffer((text + WINDOW_PADDING).encode("utf-32-le"), "<u4"),
            mode="clip",
        )

    def _cells(
        self, states: np.ndarray, symbols: np.ndarray, offset: int
    ) -> np.ndarray:
        return states * self._width + symbols[offset : offset + len(states)]


@dataclass(frozen=True)
class WindowSVM:
    """An SVM whose margin is ``BIAS`` plus the coefficient-weighted sum of a window's kernel with each landmark."""

    landmarks: Sequence[str] = ()
    coefficients: Sequence[float] = ()

    def worst_windows(self, texts: Sequence[str]) -> list[tuple[float, str]]:
        """Return each text's maximum margin and the first window reaching it. Windows may extend past either end."""
        joined = WINDOW_PADDING.join(["", *texts, ""])
        chunk_starts = range(0, len(joined), _CHARS_AT_ONCE)
        sums = np.concatenate(
            [
                self._window_sums(joined[i : i + _CHARS_AT_ONCE + WINDOW_CHARS])
                for i in chunk_starts
            ]
        )
        top_windows, start = [], 0
        for text in texts:
            end = start + len(WINDOW_PADDING) + len(text)
            position = start + sums[start:end].argmax()
            window = joined[position : position + WINDOW_CHARS].strip(WINDOW_PADDING)
            top_windows.append((BIAS + sums.item(position) * _WEIGHT_UNIT, window))
            start = end
        return top_windows

    @cached_property
    def _folded(self) -> tuple[SubsequenceAutomaton, np.ndarray]:
        """The landmark automaton and its quantized weights, indexed by skip count and subsequence id."""
        automaton = SubsequenceAutomaton(self.landmarks)
        subsequence_ids, landmark_ids, values = automaton.features(self.landmarks)
        weights = np.bincount(
            subsequence_ids,
            values * np.asarray(self.coefficients)[landmark_ids],
            automaton.count,
        )
        return automaton, np.rint(
            np.outer(SKIP_DECAY ** np.arange(MAX_SKIPS + 1), weights) / _WEIGHT_UNIT
        ).astype(np.int32)

    def _window_sums(self, text: str) -> np.ndarray:
        """Score each window by prefix sums: subsequences ending by its end, minus those starting before its start."""
        automaton, weights = self._folded
        start_weights, end_weights = np.zeros(
            (2, len(text) + WINDOW_CHARS + 1), np.int32
        )
        for span, skips, subsequence_ids in automaton.find(text):
            values = weights[skips].take(subsequence_ids)
            start_weights[1 : 1 + len(text)] += values
            end_weights[span : span + len(text)] += values
        num_windows = min(len(text), _CHARS_AT_ONCE)
        return (
            end_weights.cumsum()[WINDOW_CHARS:][:num_windows]
            - start_weights.cumsum()[:num_windows]
        ).astype(np.int32)


def refit_svm(
    model: WindowSVM,
    windows: Sequence[str],
    labels: np.ndarray,
    costs: np.ndarray,
    max_landmarks: int,
) -> tuple[WindowSVM, np.ndarray]:
    """Refit the SVM on ``windows`` and return the new model and the windows' margins.

    ``labels`` are -1 or 1, and ``costs`` weight each window's squared hinge loss. Existing landmarks are
    kept. New ones are added, up to ``max_landmarks`` in total, from the window substrings with the largest
    weighted errors, as in Keerthi, Chapelle and DeCoste (2006).
    """
    features = kernel_matrix(windows, model.landmarks)
    errors = (
        costs
        * labels
        * np.maximum(1 - labels * (features @ np.float32(model.coefficients) + BIAS), 0)
    )
    new_landmarks = _select_landmarks(windows, errors, set(model.landmarks))[
        : max(max_landmarks - len(model.landmarks), 0)
    ]
    landmarks = [*model.landmarks, *new_landmarks]
    features = np.hstack([features, kernel_matrix(windows, new_landmarks)])
    penalty = kernel_matrix(landmarks, landmarks) + _JITTER * np.eye(len(landmarks))
    weights = _solve_primal_svm(
        features,
        labels,
        costs,
        penalty,
        np.array([*model.coefficients, *[0] * len(new_landmarks)], float),
    )
    return WindowSVM(landmarks, weights.tolist()), features @ np.float32(weights) + BIAS


def kernel_matrix(strings: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    """Compute the kernel between every string and every landmark."""
    automaton = SubsequenceAutomaton(landmarks)
    subsequence_ids, landmark_ids, values = automaton.features(landmarks)
    indptr = np.searchsorted(subsequence_ids, np.arange(automaton.count + 1))
    matrix = np.zeros((len(strings), len(landmarks)), np.float32)
    for start in range(0, len(strings), _STRING_BATCH_SIZE):
        block = matrix[start : start + _STRING_BATCH_SIZE]
        shared_ids, rows, row_values = automaton.features(
            strings[start : start + _STRING_BATCH_SIZE]
        )
        counts = indptr[shared_ids + 1] - indptr[shared_ids]
        entries = np.repeat(
            indptr[shared_ids + 1] - counts.cumsum(), counts
        ) + np.arange(counts.sum())
        flat_indices = np.repeat(rows * len(landmarks), counts) + landmark_ids[entries]
        block[:] = np.bincount(
            flat_indices, np.repeat(row_values, counts) * values[entries], block.size
        ).reshape(block.shape)
    return matrix


def _select_landmarks(
    windows: Sequence[str], errors: np.ndarray, existing: set[str]
) -> list[str]:
    """Rank candidate landmarks, best first.

    Each margin-violating window votes for only one of its substrings, so a few frequent ones cannot dominate.
    """
    violations = [
        (_pieces(windows[index]) - existing, errors.item(index))
        for index in np.flatnonzero(errors)
    ]
    error_sums, votes = Counter(), Counter()
    for candidates, error in violations:
        error_sums.update(dict.fromkeys(candidates, error))
    for candidates, error in violations:
        if candidates:
            votes[
                max(
                    candidates,
                    key=lambda candidate: (error_sums[candidate] * error, candidate),
                )
            ] += abs(error)
    return sorted(
        error_sums,
        key=lambda candidate: (
            -votes[candidate],
            -abs(error_sums[candidate]),
            candidate,
        ),
    )


def _pieces(window: str) -> set[str]:
    return {
        window[start : start + LANDMARK_CHARS]
        for start in range(max(len(window) - LANDMARK_CHARS, 0) + 1)
    }


def _solve_primal_svm(
    features: np.ndarray,
    labels: np.ndarray,
    costs: np.ndarray,
    penalty: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Solve the primal SVM problem with Newton's method (Keerthi and DeCoste, 2005)."""

    def hinge_losses(candidate: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ np.float32(candidate) + BIAS), 0)

    def objective(candidate: np.ndarray) -> float:
        return candidate @ penalty @ candidate + costs @ hinge_losses(candidate) ** 2

    hessian = penalty.copy()
    rhs = np.zeros(len(weights))
    active_costs = np.zeros(len(features))
    for _ in range(_NEWTON_STEPS):
        cost_delta = costs * (hinge_losses(weights) > 0) - active_costs
        for rows in np.array_split(
            np.flatnonzero(cost_delta), len(features) // (8 * _STRING_BATCH_SIZE) + 1
        ):
            scaled = features[rows].T * cost_delta[rows]
            hessian += scaled @ features[rows].astype(float)
            rhs += scaled @ (labels[rows] - BIAS)
        active_costs += cost_delta
        target, threshold = np.linalg.solve(hessian, rhs), objective(weights) * (
            1 - 1e-4
        )
        candidates = (
            weights + (target - weights) / 2**halvings for halvings in range(12)
        )
        if (
            improved := next(
                (
                    candidate
                    for candidate in candidates
                    if objective(candidate) < threshold
                ),
                None,
            )
        ) is None:
            break
        weights = improved
    return weights
