"""Document quality scoring with hierarchical empirical Bayes.

Each path's rate of good documents has a beta prior centered on its host's rate, and each host's rate has
one centered on the corpus rate. Prior strengths are estimated from the between-path and between-host
variance. A document's posterior odds are its path's odds times the likelihood ratio of a text classifier.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    try_divide,
    try_parse_url,
    when,
)

from loanloom.llm.joins import row_key, anti_join_by_key
from loanloom.llm.learning import get_valid_labels
from loanloom.llm.tasks import map_texts
from loanloom.llm.text_classifier import fit_text_classifier
from loanloom.operators.skew import skew_aware_join
from loanloom.sources.scratch import materialize

# Lower and upper bounds on prior strength, as an equivalent number of labelled documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 10_000.0)
_MAX_PROBABILITY = 1 - 1e-9


@dataclass(frozen=True)
class QualitySettings:
    """Settings for quality scoring.

    The classifier is trained on at most ``max_examples`` labelled rows, while site rates use all rows.
    Labelled documents contribute their label to those rates, and unlabelled ones contribute the
    classifier's probability, weighted by ``unlabelled_weight``. A document is kept if its probability
    is at least ``threshold``.
    """

    max_examples: int = 30_000
    unlabelled_weight: float = 0.25
    threshold: float = 0.5
    label: str = "quality"


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's lowercase host and top-level directory. Both are null if the URL is malformed."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return lower(host), regexp_extract(path, "^/([^/]*)/", 1)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Score the quality of each row.

    Returns ``doc_id``, ``text_probability``, ``host_rate``, ``path_rate``, ``probability`` and ``kept``.
    Both rates are leave-one-out posterior means, so a row's own evidence is not counted twice.

    Null, empty and whitespace-only texts get probability 0 and are excluded from the rates. A null host
    or path is treated as an empty string. Conflicting labels and labels other than 0 and 1 are ignored;
    with no labels, all odds are even. The threshold is inclusive. Duplicate rows are all counted, null
    ids are treated as unlabelled, other columns are ignored, and empty input returns no rows.
    """
    scored = _compute_posteriors(documents, labels, host, path, settings)
    return scored.select("key.doc_id", *scored.columns[1:])


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, preserving all columns."""
    rejected_keys = (
        _compute_posteriors(documents, labels, host, path, settings)
        .filter(~col("kept"))
        .select("key")
    )
    return anti_join_by_key(
        documents,
        row_key(_string_or_empty(host), _string_or_empty(path)),
        materialize(rejected_keys),
    )


def _string_or_empty(column: Column) -> Column:
    return coalesce(column.cast("string"), lit(""))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _compute_posteriors(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    settings: QualitySettings,
) -> DataFrame:
    valid_labels = get_valid_labels(labels, settings.label)
    classifier = fit_text_classifier(documents, valid_labels, settings.max_examples)

    def classify_batch(texts: list[bytes]) -> tuple:
        return classifier.log_odds(texts), [bool(text.strip()) for text in texts]

    host = _string_or_empty(host)
    path = _string_or_empty(path)
    passthrough = [
        row_key(host, path).alias("key"),
        "doc_id",
        host.alias("host"),
        path.alias("path"),
    ]
    classified = materialize(
        map_texts(
            documents, classify_batch, "log_odds double, has_words boolean", passthrough
        )
    )
    outcomes = materialize(
        _with_weighted_outcomes(
            skew_aware_join(classified, valid_labels, ["doc_id"], "left"), settings
        )
    )

    with_rates = _with_site_rates(outcomes)
    prior = greatest(
        least("path_rate", lit(_MAX_PROBABILITY)), lit(1 - _MAX_PROBABILITY)
    )
    posterior = _sigmoid(
        log(prior / (1 - prior)) + col("log_odds") - classifier.base_log_odds
    )
    probability = when(col("has_words"), F.round(posterior, 12)).otherwise(0.0)
    is_kept = probability >= settings.threshold
    return with_rates.select(
        "key",
        "text_probability",
        "host_rate",
        "path_rate",
        probability.alias("probability"),
        is_kept.alias("kept"),
    )


def _with_weighted_outcomes(
    classified: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Add each row's contribution to the site rates: an ``outcome`` between 0 and 1, and its ``weight``."""
    probability = when(col("has_words"), _sigmoid(col("log_odds"))).otherwise(0.0)
    weight = (
        when(~col("has_words"), 0.0)
        .when(col("label").isNull(), settings.unlabelled_weight)
        .otherwise(1.0)
    )
    return classified.withColumns(
        {
            "text_probability": probability,
            "outcome": coalesce("label", probability),
            "weight": weight,
        }
    ).drop("doc_id", "label")


def _with_site_rates(outcomes: DataFrame) -> DataFrame:
    """Add ``host_rate`` and ``path_rate``, using sums that are partially aggregated before each shuffle."""
    weight = col("weight")
    weighted_outcome = col("weight") * col("outcome")
    path_stats = materialize(
        outcomes.groupBy("host", "path").agg(
            F.sum(weight).alias("path_weight"),
            F.sum(weighted_outcome).alias("path_good"),
            F.sum(weighted_outcome * col("outcome")).alias("squares"),
            count_if(weight > 0).alias("voters"),
        )
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.sum("path_weight").alias("host_weight"),
            F.sum("path_good").alias("host_good"),
            F.sum("squares").alias("squares"),
            F.sum("voters").alias("voters"),
            count_if(col("path_weight") > 0).alias("paths"),
            F.sum(try_divide(col("path_good") ** 2, "path_weight")).alias(
                "path_squares"
            ),
            try_divide(F.sum(col("path_weight") ** 2), F.sum("path_weight")).alias(
                "path_concentration"
            ),
        )
    )
    corpus_rate, host_strength, path_strength = _fit_priors(host_stats)
    totals = skew_aware_join(
        path_stats.drop("squares", "voters"),
        host_stats.select("host", "host_weight", "host_good"),
        ["host"],
    )

    def smooth_rate(level: str, prior_mean: Column | float, strength: float) -> Column:
        return (col(f"{level}_good") - weighted_outcome + strength * prior_mean) / (
            col(f"{level}_weight") - weight + strength
        )

    joined = skew_aware_join(outcomes, materialize(totals), ["host", "path"])
    with_host_rate = joined.withColumn(
        "host_rate", smooth_rate("host", corpus_rate, host_strength)
    )
    return with_host_rate.withColumn(
        "path_rate", smooth_rate("path", col("host_rate"), path_strength)
    )


def _fit_priors(host_stats: DataFrame) -> tuple[float, float, float]:
    """Return the corpus rate and method-of-moments estimates of the host and path prior strengths.

    Each strength is the within-path variance divided by the variance of the true rates, as in the
    credibility model of Buhlmann and Straub (1970).
    """
    sums = (
        host_stats.agg(
            *(F.sum(name).alias(name) for name in host_stats.columns[1:]),
            count_if(col("host_weight") > 0).alias("hosts"),
            F.sum(try_divide(col("host_good") ** 2, "host_weight")).alias(
                "host_squares"
            ),
            try_divide(F.sum(col("host_weight") ** 2), F.sum("host_weight")).alias(
                "host_concentration"
            ),
            try_divide(F.sum("host_good") ** 2, F.sum("host_weight")).alias(
                "corpus_squares"
            ),
        )
        .fillna(0)
        .first()
    )
    within_variance = (sums.squares - sums.path_squares) / max(
        sums.voters - sums.paths, 1
    )

    def estimate_strength(
        between_sum_squares: float, degrees_of_freedom: int, concentration: float
    ) -> float:
        min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
        excess = between_sum_squares - degrees_of_freedom * within_variance
        if degrees_of_freedom <= 0 or excess <= 0:
            return max_strength
        return min(
            max(
                within_variance * (sums.host_weight - concentration) / excess,
                min_strength,
            ),
            max_strength,
        )

    return (
        (sums.host_good + 1) / (sums.host_weight + 2),
        estimate_strength(
            sums.host_squares - sums.corpus_squares,
            sums.hosts - 1,
            sums.host_concentration,
        ),
        estimate_strength(
            sums.path_squares - sums.host_squares,
            sums.paths - sums.hosts,
            sums.path_concentration,
        ),
    )
