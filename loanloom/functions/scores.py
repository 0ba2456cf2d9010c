"""Row-level expressions for model evaluation metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, log, trunc, when

MIN_PROBABILITY = 1e-15
MIN_SHARE = 1e-4


def is_probability(score: Column) -> Column:
    """Return true for a score in [0, 1] and false otherwise, including for null and NaN."""
    return score.isNotNull() & score.between(0.0, 1.0)


def clipped_neg_log(probability: Column) -> Column:
    """Return the negative log of a probability, clipped at ``MIN_PROBABILITY`` to keep the result finite."""
    return -log(greatest(probability, lit(MIN_PROBABILITY)))


def row_log_loss(label: Column, score: Column) -> Column:
    """Return the log loss of a single prediction."""
    return clipped_neg_log(when(label == 1, score).otherwise(1 - score))


def stability_term(expected: Column, observed: Column) -> Column:
    """Return a bin's contribution to the population stability index (PSI), given its share of each population."""
    expected_share, observed_share = (
        greatest(share, lit(MIN_SHARE)) for share in (expected, observed)
    )
    return (observed_share - expected_share) * log(observed_share / expected_share)


def period_start(timestamp: Column, unit: str) -> Column:
    """Truncate a timezone-naive timestamp to the first day of its ``"week"`` (Monday) or ``"month"``.

    Casting to date first makes the result independent of the session time zone.
    """
    return trunc(timestamp.cast("date"), unit)
