"""Brute-force NumPy reference implementations of the model and its metrics, used to validate the Spark versions."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from cabcast.trips.features import FEATURES


def pairwise_auc(labels, scores):
    """Compute ROC AUC as the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    labels, scores = np.asarray(labels), np.round(np.asarray(scores), 9)
    negatives = scores[labels == 0]
    return np.mean(
        [
            (score > negatives).mean() + (score == negatives).mean() / 2
            for score in scores[labels == 1]
        ]
    )


def compute_classification_metrics(labels, scores):
    actual = np.asarray(labels) == 1
    predicted = np.asarray(scores) > 0.5
    precision = actual[predicted].mean()
    recall = predicted[actual].mean()
    return {
        "accuracy": (actual == predicted).mean(),
        "precision": precision,
        "recall": recall,
        "f1": 2 * precision * recall / (precision + recall),
        "roc_auc": pairwise_auc(labels, scores),
    }


def build_design_matrix(train_df, df, features=FEATURES):
    """Build a dense design matrix with named columns from ``df``, using preprocessing fitted on ``train_df``."""
    columns = {}
    for name in features.numeric:
        imputed = train_df[name].fillna(train_df[name].median())
        columns[name] = (df[name].fillna(train_df[name].median()) - imputed.mean()) / (
            imputed.std(ddof=0) or 1
        )
    for name in features.ids:
        mode = train_df[name].mode().min()
        counts, ids = train_df[name].fillna(mode).value_counts(), df[name].fillna(mode)
        columns |= {
            f"{name}_{level}": ids == level
            for level in sorted(counts.index[counts >= 50])
        }
        if (counts < 50).any():
            columns[f"{name}_infrequent"] = ids.isin(counts.index[counts < 50])
    return pd.DataFrame({**columns, "intercept": 1}, dtype=float)


def solve_newton(design_matrix, labels, weights, penalties):
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probs = 1 / (1 + np.exp(-design_matrix @ coefficients))
        gradient = (
            design_matrix.T @ (weights * (probs - labels)) + penalties * coefficients
        )
        hessian = (
            design_matrix.T * (weights * probs * (1 - probs))
        ) @ design_matrix + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-9:
            return coefficients
    raise ArithmeticError("no convergence")


@dataclass
class ExactModel:
    """Reference logistic regression that exactly minimizes the class-balanced, L2-regularized loss."""

    training: pd.DataFrame
    features: object = FEATURES
    c: float = 1.0

    def __post_init__(self):
        design_matrix = build_design_matrix(self.training, self.training, self.features)
        labels = self.training[self.features.label]
        weights = len(labels) / (2 * labels.map(labels.value_counts()))
        penalties = (design_matrix.columns != "intercept") / self.c
        solution = solve_newton(
            design_matrix.to_numpy(), labels.to_numpy(), weights.to_numpy(), penalties
        )
        self.coefficients = pd.Series(solution, design_matrix.columns)

    def scores(self, df):
        return 1 / (
            1
            + np.exp(
                -build_design_matrix(self.training, df, self.features)
                @ self.coefficients
            )
        )

    def report(self, df):
        sizes = {
            "train_rows": len(self.training),
            "test_rows": len(df),
            "model_inputs": len(self.coefficients) - 1,
        }
        return sizes | compute_classification_metrics(
            df[self.features.label], self.scores(df)
        )


def pool_adjacent_violators(totals, weights):
    """Return the non-decreasing sequence closest to ``totals / weights`` (weighted isotonic regression)."""
    blocks = []
    for total, weight in zip(totals, weights, strict=True):
        block = np.array([total, weight, 1])
        while blocks and blocks[-1][0] * block[1] > block[0] * blocks[-1][1]:
            block += blocks.pop()
        blocks.append(block)
    return [total / weight for total, weight, length in blocks for _ in range(length)]
