"""Document quality scoring with attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, and only the bag is labelled. Each passage is represented by character,
word and repetition features and encoded by a learned layer. The encodings are pooled with gated attention
and the result is scored. A few low-quality passages can therefore determine a long document's score, and
the attention weights identify them.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from cabcast.llm.batches import map_values, text_or_empty, with_struct_fields
from cabcast.llm.labelled import sample_labelled_documents

PASSAGE_BYTES = 512
# Per-class limits on the training sample.
SAMPLE_DOCUMENTS = 2000
SAMPLE_CHARS = 8_000_000

# Bytes are counted by class: one class per entry, plus one for all other bytes.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_NUM_WORD_LENGTHS = 16
_WORD_BUCKETS = 128
_NUM_FEATURES = len(_BYTE_CLASSES) + 1 + _NUM_WORD_LENGTHS + _WORD_BUCKETS + 3
_PASSAGE_BATCH_SIZE = 2048

_ENCODING, _ATTENTION = 32, 16
_STEPS = 600
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05


@dataclass(frozen=True)
class Bags:
    """Stacked passage features for a batch of documents, with each document's passage count (at least one)."""

    features: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, passages: list[np.ndarray]) -> "Bags":
        return cls(np.concatenate(passages), np.array([len(rows) for rows in passages]))

    def reduce(self, operation: np.ufunc, per_passage: np.ndarray) -> np.ndarray:
        return operation.reduceat(per_passage, np.cumsum(self.sizes) - self.sizes)

    def spread(self, per_bag: np.ndarray) -> np.ndarray:
        return np.repeat(per_bag, self.sizes, axis=0)


@dataclass(frozen=True)
class AttentionModel:
    """Weights of the passage encoder, gated attention and output layer, keyed by name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def initial(cls, rng: np.random.Generator) -> "AttentionModel":
        """Initialize the hidden layers randomly and the output layer to zero, so every document scores 0.5."""
        layer_shapes = {
            "encode": (_NUM_FEATURES, _ENCODING),
            "value": (_ENCODING, _ATTENTION),
            "gate": (_ENCODING, _ATTENTION),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in layer_shapes.items()
        }
        vector_sizes = {
            "shift": _ENCODING,
            "attend": _ATTENTION,
            "score": _ENCODING,
            "bias": 1,
        }
        return cls(
            weights | {name: np.zeros(size) for name, size in vector_sizes.items()}
        )

    def predict(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each passage's attention weight within its bag."""
        *_, attention, _, probability = self._forward(bags)
        return probability, attention

    def gradients(
        self, bags: Bags, labels: np.ndarray, sample_weights: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the log-loss, summed over bags and weighted by ``sample_weights``."""
        encoded, value, gate, attention, pooled, probability = self._forward(bags)
        d_logit = (probability - labels) * sample_weights
        d_pooled = bags.spread(np.outer(d_logit, self.weights["score"]))
        d_attention_logits = attention * (
            (encoded - bags.spread(pooled)) * d_pooled
        ).sum(axis=1)
        d_gated = np.outer(d_attention_logits, self.weights["attend"])
        d_value = d_gated * gate * (1 - value**2)
        d_gate = d_gated * value * gate * (1 - gate)
        d_attention_input = (
            d_value @ self.weights["value"].T + d_gate @ self.weights["gate"].T
        )
        d_encoded = (attention[:, None] * d_pooled + d_attention_input) * (
            1 - encoded**2
        )
        return {
            "encode": bags.features.T @ d_encoded,
            "shift": d_encoded.sum(axis=0),
            "value": encoded.T @ d_value,
            "gate": encoded.T @ d_gate,
            "attend": d_attention_logits @ (value * gate),
            "score": d_logit @ pooled,
            "bias": d_logit.sum(keepdims=True),
        }

    def _forward(self, bags: Bags) -> tuple[np.ndarray, ...]:
        encoded = np.tanh(
            bags.features @ self.weights["encode"] + self.weights["shift"]
        )
        value = np.tanh(encoded @ self.weights["value"])
        gate = _sigmoid(encoded @ self.weights["gate"])
        attention_logits = (value * gate) @ self.weights["attend"]
        exp_logits = np.exp(
            attention_logits - bags.spread(bags.reduce(np.maximum, attention_logits))
        )
        attention = exp_logits / bags.spread(bags.reduce(np.add, exp_logits))
        pooled = bags.reduce(np.add, attention[:, None] * encoded)
        return (
            encoded,
            value,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ self.weights["score"] + self.weights["bias"]),
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_chars: int = SAMPLE_CHARS,
    seed: int = 0,
) -> AttentionModel:
    """Fit a quality model on document ``text`` and binary ``labels``, joined on ``doc_id``.

    Uses at most ``sample_documents`` whole documents and ``sample_chars`` characters per class; see
    ``sample_labelled_documents`` for null and duplicate handling. With no labelled documents, every score is 0.5.
    """
    sample = sample_labelled_documents(
        documents, labels, label, sample_documents, sample_chars, seed
    )
    features = map_values(
        F.col("text"),
        lambda texts: [extract_passage_features(text).tobytes() for text in texts],
        "binary",
    )
    table = (
        sample.select("doc_id", "label", "weight", features.alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    passages = [
        np.frombuffer(cell.as_buffer(), np.float32).reshape(-1, _NUM_FEATURES)
        for cell in table["features"]
    ]
    return train(passages, table["label"].to_numpy(), table["weight"].to_numpy(), seed)


def score_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Score each full ``text``, adding ``score`` (0 to 1), ``n_passages`` and ``key_passage``.

    ``key_passage`` is the index of the passage with the highest attention; ties go to the first.
    A null or empty text counts as one empty passage. Rows are scored independently using only their text,
    so ids, duplicate rows and empty tables need no special handling. Existing columns with these three
    names are overwritten, and all others pass through.
    """

    def score_batch(texts: list[str]) -> list[tuple]:
        bags = Bags.of([extract_passage_features(text) for text in texts])
        probability, attention = model.predict(bags)
        key_passages = [
            int(weights.argmax())
            for weights in np.split(attention, np.cumsum(bags.sizes)[:-1])
        ]
        # Round because floating-point error in matrix products varies with batch size.
        return list(
            zip(probability.round(9).tolist(), bags.sizes.tolist(), key_passages)
        )

    return with_struct_fields(
        documents,
        map_values(
            text_or_empty(),
            score_batch,
            "score double, n_passages int, key_passage int",
        ),
    )


def extract_passage_features(text: str) -> np.ndarray:
    """Split a text evenly into passages of at most ``PASSAGE_BYTES`` and return one feature row per passage."""
    data = text.encode()
    n_passages = max(1, -(-len(data) // PASSAGE_BYTES))
    bounds = np.arange(n_passages + 1) * len(data) // n_passages
    batches = (
        bounds[start : start + _PASSAGE_BATCH_SIZE + 1]
        for start in range(0, n_passages, _PASSAGE_BATCH_SIZE)
    )
    return np.concatenate(
        [
            _featurize_passages(data[batch[0] : batch[-1]], np.diff(batch))
            for batch in batches
        ],
        dtype=np.float32,
    )


def train(
    passages: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, seed: int = 0
) -> AttentionModel:
    """Train on bags of passage features, minimizing weighted log-loss with AdamW (decoupled weight decay)."""
    rng = np.random.default_rng(seed)
    model = AttentionModel.initial(rng)
    first_moment, second_moment = (
        {name: np.zeros_like(values) for name, values in model.weights.items()}
        for _ in range(2)
    )
    for step, batch in enumerate(_sample_minibatches(len(passages), rng), 1):
        bags = Bags.of([passages[index] for index in batch])
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / _STEPS))
        for name, gradient in model.gradients(
            bags, labels[batch], weights[batch] / weights[batch].sum()
        ).items():
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.001 * (gradient**2 - second_moment[name])
            update = (
                first_moment[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-6)
            )
            model.weights[name] -= learning_rate * (
                update + _WEIGHT_DECAY * model.weights[name]
            )
    return model


def _sample_minibatches(n_bags: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    return (
        rng.choice(n_bags, min(n_bags, _BAGS_PER_STEP), replace=False)
        for _ in range(_STEPS if n_bags else 0)
    )


def _featurize_passages(data: bytes, sizes: np.ndarray) -> np.ndarray:
    """Compute one feature row per passage.

    Features are the square roots of the relative frequencies of byte classes, word lengths, hashed words
    and repeated words, plus the relative passage size.
    """
    codes = np.frombuffer(data, np.uint8)
    byte_to_passage = np.repeat(np.arange(len(sizes)), sizes)
    starts, ends = (
        np.flatnonzero(np.diff(_IS_SPACE[codes], prepend=True, append=True))
        .reshape(-1, 2)
        .T
    )
    word_to_passage = byte_to_passage[starts]
    word_hashes = np.fromiter(map(xxh32_intdigest, data.lower().split()), np.int64)

    def sqrt_frequencies(
        passage_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * n_bins + bin_ids, minlength=len(sizes) * n_bins
        ).reshape(-1, n_bins)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    passage_word_keys = np.sort(word_to_passage << 32 | word_hashes)
    return np.hstack(
        [
            sqrt_frequencies(
                byte_to_passage, _BYTE_TO_CLASS[codes], len(_BYTE_CLASSES) + 1
            ),
            sqrt_frequencies(
                word_to_passage,
                np.minimum(ends - starts, _NUM_WORD_LENGTHS) - 1,
                _NUM_WORD_LENGTHS,
            ),
            sqrt_frequencies(
                word_to_passage, word_hashes % _WORD_BUCKETS, _WORD_BUCKETS
            ),
            sqrt_frequencies(word_to_passage, np.diff(word_hashes, prepend=-1) == 0, 2)[
                :, 1:
            ],
            sqrt_frequencies(
                word_to_passage, np.diff(passage_word_keys, prepend=-1) == 0, 2
            )[:, 1:],
            sizes[:, None] / PASSAGE_BYTES,
        ]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
