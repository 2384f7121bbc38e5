"""Toxicity classification with a string-kernel SVM trained on labelled sentences.

The SVM scores every character window of a sentence, including spaces, and a text takes its maximum window
score. This lets it learn toxic phrases made of harmless words and detect insults obfuscated by joining words
or inserting a letter or space. Training uses multiple-instance learning: every window of a clean sentence
must be negative, and at least one window of a toxic sentence must be positive (Andrews et al., 2002).

Each round finds the highest-scoring window of every sampled sentence in parallel, then refits the SVM on the
hardest examples in a single task. Only landmarks, coefficients and support windows are collected to the driver.
"""

import random
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.functions.hashing import uniform
from cabcast.llm.batches import (
    map_partitions,
    map_values,
    text_or_empty,
    with_struct_fields,
)
from cabcast.llm.labelled import sample_labelled_documents
from cabcast.llm.sentences import label_sentences, passages, plain_sentences
from cabcast.llm.string_kernel import WINDOW_PADDING, WindowSVM, refit_svm

# Misclassification costs. Clean windows cost the most because a long text has thousands of potential false positives.
_TOXIC_COST = 0.3
_DISGUISE_COST = 0.1
_CLEAN_COST = 8.0
_AUGMENTATIONS_PER_WINDOW = 20
# A window exactly on the SVM margin scores 0.95 or 0.05.
_SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class TrainingLimits:
    """Limits on training data, iterations and model size.

    The sample is capped at ``sample_documents`` complete texts and ``sample_chars`` characters per class.
    Training runs for at most ``rounds`` rounds. Each scans all sampled sentences and fits up to ``working_windows``
    windows from each of four groups: new hard negatives, earlier hard negatives, toxic windows and their
    augmentations. The model has at most ``landmarks`` landmarks, and the fitting task needs about 32 bytes per
    (landmark, working window) pair.
    """

    sample_documents: int = 4000
    sample_chars: int = 12_000_000
    rounds: int = 6
    working_windows: int = 6000
    landmarks: int = 768


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    limits: TrainingLimits = TrainingLimits(),
    seed: int = 0,
) -> WindowSVM:
    """Fit a toxicity model on sentences or documents (``doc_id``, ``text``) labelled 0 or 1 in ``labels_df``.

    See ``sample_labelled_documents`` for null and duplicate handling, and ``label_sentences`` for how document
    labels propagate to sentences. Other columns are ignored. If there are no toxic sentences, the model
    classifies everything as clean.
    """
    sample_df = sample_labelled_documents(
        docs_df,
        labels_df,
        label_col,
        limits.sample_documents,
        limits.sample_chars,
        seed,
    )
    sentences_df = label_sentences(sample_df)
    model, support = WindowSVM(), []
    clean_df, toxic_df = (
        sentences_df.filter(F.col("label") == value) for value in (0, 1)
    )
    # Reserve half of the toxic working set for a fixed sample of sentences so common insults are never forgotten.
    in_fixed_sample = (
        uniform("sentence") * toxic_df.count() < limits.working_windows / 2
    )
    class_dfs = [
        clean_df.withColumn("is_regular", F.lit(False)),
        toxic_df.withColumn("is_regular", in_fixed_sample),
    ]
    window_dfs = [
        df.selectExpr(
            "label", "explode(likely) AS window", "0D AS margin", "is_regular"
        )
        for df in class_dfs
    ]
    for round_num in range(1, limits.rounds + 1):
        # The final third of the rounds only refine the coefficients, without adding landmarks.
        max_landmarks = min(
            limits.landmarks,
            -(-3 * round_num * limits.landmarks // (2 * limits.rounds)),
        )
        prev_model, (model, support) = model, _refit(
            model, support, window_dfs, limits.working_windows, max_landmarks
        )
        if model == prev_model:
            break
        window_dfs = [_score_sentence_windows(df, model) for df in class_dfs]
    return model


def score_toxicity(docs_df: DataFrame, model: WindowSVM) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] for each full ``text``, and the ``worst_window`` that produced it.

    Scores of 0.5 or higher are toxic. The window is normalized by ``plain_sentences``, and ties go to the first
    window. Text with no letters, including null or empty text, scores 0 with a null window. Each row is scored
    from its text alone, so IDs, duplicate rows and empty DataFrames need no special handling. Existing columns
    with these two names are overwritten, and all others are preserved. Model size is bounded by the landmark count.
    """

    def score_batch(texts: list[str]) -> list[tuple]:
        worst_windows = find_worst_windows(texts, model)
        return [
            (0.5 + 0.5 * np.tanh(_SCORE_SLOPE * margin / 2), window)
            for margin, window in worst_windows
        ]

    return with_struct_fields(
        docs_df,
        map_values(text_or_empty(), score_batch, "score double, worst_window string"),
    )


def find_worst_windows(
    texts: Sequence[str], model: WindowSVM
) -> list[tuple[float, str | None]]:
    """Return the maximum margin and its window for each text.

    Windows never cross sentence boundaries, so passages can be scored one at a time.
    """
    worst_windows = [(-np.inf, None)] * len(texts)
    for passage_batch in zip_longest(*map(passages, texts), fillvalue=""):
        normalized = [
            WINDOW_PADDING.join(plain_sentences(passage)) for passage in passage_batch
        ]
        candidates = zip(normalized, worst_windows, model.worst_windows(normalized))
        worst_windows = [
            new if passage and new[0] > current[0] else current
            for passage, current, new in candidates
        ]
    return worst_windows


def _score_sentence_windows(sentences_df: DataFrame, model: WindowSVM) -> DataFrame:
    worst_window = map_values(
        F.col("sentence"), model.worst_windows, "margin double, window string"
    )
    return sentences_df.select("*", F.inline(F.array(worst_window))).select(
        "label", "window", "margin", "is_regular"
    )


def _refit(
    model: WindowSVM,
    support: Sequence[str],
    window_dfs: Sequence[DataFrame],
    max_windows: int,
    max_landmarks: int,
) -> tuple[WindowSVM, list[str]]:
    """Refit on each class's hardest windows plus the clean ``support`` windows; return the new model and support."""

    def fit_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        examples = {(0, window) for window in support}.union(rows)
        clean, toxic = (
            sorted(window for label, window in examples if label == target)
            for target in (0, 1)
        )
        if toxic:
            augmented = _augment_windows(
                toxic, min(max_windows, _AUGMENTATIONS_PER_WINDOW * len(toxic))
            )
            sizes = [len(toxic), len(augmented), len(clean)]
            signs = np.repeat([1, 1, -1], sizes)
            costs = np.repeat([_TOXIC_COST, _DISGUISE_COST, _CLEAN_COST], sizes)
            new_model, margins = refit_svm(
                model, [*toxic, *augmented, *clean], signs, costs, max_landmarks
            )
            hard_negatives = [
                clean[index]
                for index in np.argsort(-margins[signs < 0], kind="stable")[
                    :max_windows
                ]
            ]
            yield new_model.landmarks, new_model.coefficients, hard_negatives

    clean_df, toxic_df = (
        df.filter("(label = 1 OR margin > -1) AND window != ''")
        .distinct()
        .orderBy(
            F.desc("is_regular"),
            F.expr("(2 * label - 1) * margin"),
            F.xxhash64("window"),
        )
        .limit(max_windows)
        for df in window_dfs
    )
    working_set_df = clean_df.union(toxic_df).select("label", "window").coalesce(1)
    schema = (
        "landmarks array<string>, coefficients array<double>, support array<string>"
    )
    results = map_partitions(working_set_df, fit_partition, schema).collect()
    return (WindowSVM(*results[0][:2]), results[0].support) if results else (model, [])


def _augment_windows(windows: Sequence[str], num_samples: int) -> list[str]:
    """Generate obfuscated windows by inserting a letter or space, deleting a character, or joining words with a letter.

    These variants stay close to the original in kernel space, so training on a sample extends the margin to all of them.
    """
    rng, augmented = random.Random(0), []
    for window in rng.choices(windows, k=num_samples):
        split_index = rng.randint(1, max(len(window) - 1, 1))
        head = window[:split_index]
        tail = window[split_index:]
        letter = rng.choice(string.ascii_lowercase)
        variants = [
            head + letter + tail,
            f"{head} {tail}",
            head + tail[1:],
            window.replace(" ", letter),
        ]
        augmented += rng.choices(variants, weights=[3, 3, 2, 2])
    return augmented
