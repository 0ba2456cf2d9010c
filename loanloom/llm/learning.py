"""Shared classifier utilities: bounded sampling of labelled rows, and logistic regression."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when, xxhash64

from loanloom.sources.scratch import materialize

MAX_NEWTON_STEPS = 50
# Oversampling margin of the sample's hash filter, in standard deviations.
SAMPLE_MARGIN = 10


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label``, read from ``label_col``, for each id whose 0/1 labels all agree."""
    raw_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    by_id = raw_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    ).groupBy("doc_id")
    consistent_label = when(F.min("label") == F.max("label"), F.min("label"))
    return materialize(by_id.agg(consistent_label.alias("label")).dropna())


def sample_labels(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` of these documents' valid ``labels`` by hash, and mark the result for broadcast."""
    matched_labels = materialize(
        labels.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    fraction = (limit + SAMPLE_MARGIN * (math.sqrt(limit) + SAMPLE_MARGIN)) / max(
        matched_labels.count(), 1
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    return broadcast(
        materialize(
            matched_labels.filter(sample_key <= fraction)
            .orderBy(sample_key, "doc_id")
            .limit(limit)
        )
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflowing on large magnitudes."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression with Newton's method, and return the intercept and weights.

    Labels are smoothed as in Platt scaling, which keeps the fit finite when the classes are
    separable or one is missing. Empty input gives a zero intercept and zero weights.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([np.ones(len(labels)), features])
    ridge = np.array([1e-9] + [l2_penalty] * features.shape[1])

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + ridge @ weights**2 / 2

    weights = np.zeros(len(ridge))
    for _ in range(MAX_NEWTON_STEPS):
        probabilities = sigmoid(design @ weights)
        hessian = (design.T * (probabilities * (1 - probabilities))) @ design + np.diag(
            ridge
        )
        step = np.linalg.solve(
            hessian, design.T @ (probabilities - targets) + ridge * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-7:
            break
    return float(weights[0]), weights[1:]
