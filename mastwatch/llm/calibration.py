"""Calibrate a model's raw scores into probabilities and choose thresholds, using held-out examples."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_L2_PENALTY = 1e-3


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


class Calibration(NamedTuple):
    """A logistic curve that maps raw scores to probabilities."""

    slope: float
    intercept: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * np.asarray(scores, float) + self.intercept)


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit Platt scaling. Smoothed targets keep the parameters finite when the classes are separable."""
    n_positives = int(labels.sum())
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    features = np.column_stack([scores, np.ones(len(scores))])

    def loss(params: np.ndarray) -> float:
        logits = features @ params
        return float(
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + _L2_PENALTY * params @ params / 2
        )

    params, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-8:
        probs = sigmoid(features @ params)
        hessian = (features.T * probs * (1 - probs)) @ features + _L2_PENALTY * np.eye(
            2
        )
        step = np.linalg.solve(
            hessian, features.T @ (probs - targets) + _L2_PENALTY * params
        )
        while np.abs(step).max() > 1e-8 and loss(params - step) >= loss(params):
            step /= 2
        params -= step
    return Calibration(*params.tolist())


def find_recall_threshold(
    scores: np.ndarray, labels: np.ndarray, min_recall: float
) -> float:
    """Return the highest score threshold with a recall of at least ``min_recall``."""
    positive_scores = np.sort(scores[labels])
    return float(positive_scores[int((1 - min_recall) * len(positive_scores))])
