"""A text-only quality classifier: additive logistic regression on language-agnostic text statistics."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.learning import fit_logistic, sample_labels
from loanloom.llm.tasks import map_texts
from loanloom.llm.words import Words, safe_divide, tally

# Character classes whose relative frequency in a text is used as a feature.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_`|~",
    "\n",
)
# Each feature's effect is linear between these quantiles. Knots are denser in the tails, where low-quality text falls.
KNOT_QUANTILES = (0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1)
L2_PENALTY = 1.0
REPEAT_WINDOW = 3


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return one feature vector per text, covering length, character and word composition, and repetition."""
    words = Words(texts)
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    text_indices, _, occurrences = tally(words.owners, words.codes)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, text_indices, occurrences - 1)
    has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )
    word_stats = [
        words.totals(words.lengths),
        words.totals(~has_letter[words.codes]),
        np.bincount(text_indices, minlength=len(texts)),
        max_repeats,
        words.repeated_words(REPEAT_WINDOW),
    ]
    char_counts = [
        byte_counts[:, list(char_class.encode())].sum(axis=1)
        for char_class in CHARACTER_CLASSES
    ]
    ratios = [
        *safe_divide(np.array(word_stats), words.counts),
        *safe_divide(np.array(char_counts), byte_counts.sum(axis=1)),
    ]
    return np.column_stack([np.log1p(words.counts), *ratios])


@dataclass(frozen=True)
class TextClassifier:
    """Models the log-odds of good quality as ``intercept`` plus a piecewise linear effect per feature.

    ``base_log_odds`` is the log-odds of the labelled sample, which serves as the classifier's prior.
    """

    intercept: float
    knots: list[np.ndarray]
    effects: list[np.ndarray]
    base_log_odds: float

    def log_odds(self, texts: list[bytes]) -> np.ndarray:
        """Predict the log-odds of good quality for each text."""
        curves = zip(
            extract_text_features(texts).T, self.knots, self.effects, strict=False
        )
        return sum(
            (np.interp(*curve) for curve in curves), np.full(len(texts), self.intercept)
        )


def fit_text_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> TextClassifier:
    """Fit on at most ``max_examples`` documents with valid ``labels``. With none, the classifier predicts even odds."""
    labelled = documents.select("doc_id", "text").join(
        sample_labels(documents, labels, max_examples), "doc_id"
    )
    schema = "features array<double>"
    featurized = map_texts(
        labelled,
        lambda texts: [list(extract_text_features(texts))],
        schema,
        ["doc_id", "label"],
    )
    examples = (
        featurized.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    if examples.num_rows == 0:
        return TextClassifier(0.0, [], [], 0.0)

    features = np.stack(examples["features"].to_numpy()).T
    targets = examples["label"].to_numpy()
    knots = [np.unique(np.quantile(values, KNOT_QUANTILES)) for values in features]
    basis = [
        np.interp(features[i], feature_knots, one_hot)
        for i, feature_knots in enumerate(knots)
        for one_hot in np.eye(len(feature_knots))
    ]
    intercept, weights = fit_logistic(np.column_stack(basis), targets, L2_PENALTY)
    effects = np.split(
        weights, np.cumsum([len(feature_knots) for feature_knots in knots])[:-1]
    )
    base_log_odds = np.log((targets.sum() + 1) / ((1 - targets).sum() + 1))
    return TextClassifier(intercept, knots, effects, float(base_log_odds))
