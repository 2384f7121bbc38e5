"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for BIO tagging.

The chain recurrences are products of small matrices in a semiring. They are evaluated with a parallel prefix
scan, so NumPy processes a whole batch of tokens in a logarithmic number of steps, with exact results.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

TAGS = OUTSIDE, BEGIN, INSIDE = range(3)
_FORBIDDEN_SCORE = -1e6
_OUTSIDE_STATE_SCORES = np.array([0, _FORBIDDEN_SCORE, _FORBIDDEN_SCORE])
_LEARNING_RATE, _PENALTY = 0.3, 0.002
# Weights are quantized to multiples of this, so sums are exact and tags do not depend on batch composition.
_WEIGHT_UNIT = 2.0**-12


class TokenSequence(NamedTuple):
    """A token sequence: feature indices (one row per template) and a mask of tokens forced to ``OUTSIDE``."""

    features: np.ndarray
    is_break: np.ndarray


@dataclass(frozen=True)
class ChainModel:
    """CRF weights: ``emissions`` is indexed by (feature, tag) and ``transitions`` by (tag, next tag).

    Every sequence starts from the ``OUTSIDE`` state.
    """

    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def of(cls, weights: np.ndarray) -> "ChainModel":
        """Build a quantized model from ``weights``, whose last rows are the transition matrix."""
        return cls(
            *np.split(np.round(weights / _WEIGHT_UNIT) * _WEIGHT_UNIT, [-len(TAGS)])
        )

    def viterbi(self, blocks: Iterable[TokenSequence]) -> np.ndarray:
        """Decode the most likely tags for a sequence given in blocks. The last token must be a break."""
        scores = _OUTSIDE_STATE_SCORES
        block_backpointers = []
        for block in blocks:
            best = _running(self._steps(block), scores, np.maximum)
            block_backpointers.append(
                (best[:, None, :-1] + self.transitions[:, :, None])
                .argmax(axis=0)
                .astype(np.uint8)
            )
            scores = best[:, -1] - best[:, -1].max()
        backpointers = np.hstack(block_backpointers)
        tags = np.zeros(backpointers.shape[1], np.uint8)
        # When backtracking, the path stays OUTSIDE until a backpointer leads to another tag, so follow only those.
        for position in np.flatnonzero(backpointers[OUTSIDE])[::-1].tolist():
            if tags[position] == OUTSIDE:
                while tag := backpointers[tags[position], position]:
                    position -= 1
                    tags[position] = tag
        return tags

    def gradient(self, sequence: TokenSequence, tags: np.ndarray) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood of ``tags``: expected minus observed counts."""
        potentials = self._steps(sequence)
        alpha = _running(potentials, _OUTSIDE_STATE_SCORES, np.logaddexp)
        beta = _running(
            potentials.transpose(1, 0, 2)[..., ::-1], np.zeros(len(TAGS)), np.logaddexp
        )[:, ::-1]
        residuals = np.exp(
            alpha[:, None, :-1]
            + potentials
            + beta[None, :, 1:]
            - np.logaddexp.reduce(alpha[:, -1])
        )
        residuals[np.append(OUTSIDE, tags[:-1]), tags, np.arange(len(tags))] -= 1
        tag_residuals = np.tile(residuals.sum(axis=0), len(sequence.features))
        emission_grads = [
            np.bincount(sequence.features.ravel(), row, len(self.emissions))
            for row in tag_residuals
        ]
        return np.vstack([np.transpose(emission_grads), residuals.sum(axis=2)])

    def _steps(self, sequence: TokenSequence) -> np.ndarray:
        """Return log potentials (transition plus emission scores), indexed by previous tag, current tag and token."""
        emission_scores = sum(
            self.emissions.take(feature_ids, axis=0)
            for feature_ids in sequence.features
        )
        emission_scores[sequence.is_break] = _OUTSIDE_STATE_SCORES
        return self.transitions[:, :, None] + np.ascontiguousarray(emission_scores.T)


def fit_weights(
    examples: Sequence[tuple[TokenSequence, np.ndarray]], num_features: int, epochs: int
) -> np.ndarray:
    """Fit weights for ``ChainModel.of`` with AdaGrad, maximizing the L2-regularized log-likelihood of ``examples``."""
    weights, squared_grad_sum = np.zeros((2, num_features + len(TAGS), len(TAGS)))
    rng = np.random.default_rng(0)
    for index in (
        index for _ in range(epochs) for index in rng.permutation(len(examples))
    ):
        gradient = (
            ChainModel.of(weights).gradient(*examples[index]) + _PENALTY * weights
        )
        squared_grad_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum + 0.1)
    return weights


def _running(
    potentials: np.ndarray, initial_scores: np.ndarray, combine: np.ufunc
) -> np.ndarray:
    """Compute each tag's score before the first step and after every step, reducing over paths with ``combine``."""
    num_steps = potentials.shape[-1]
    scores = np.empty((len(initial_scores), num_steps + 1))
    scores[:, 0] = initial_scores
    if num_steps > 1:
        paired = combine.reduce(
            potentials[:, :, None, : num_steps - 1 : 2] + potentials[None, :, :, 1::2],
            axis=1,
        )
        scores[:, ::2] = _running(paired, initial_scores, combine)
    scores[:, 1::2] = combine.reduce(
        scores[:, None, :num_steps:2] + potentials[..., ::2], axis=0
    )
    return scores
