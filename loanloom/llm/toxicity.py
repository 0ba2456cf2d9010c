"""Score toxicity with a k-nearest-neighbour classifier over labelled examples.

Texts are compared by the exact cosine similarity of their TF-IDF vectors. Toxicity depends on only a
few words, so similarity over the full vocabulary would measure topic instead. The vectors therefore use
only terms associated with the toxic label, as is usual for nearest-neighbour text classifiers (Yang and
Pedersen, "A Comparative Study on Feature Selection in Text Categorization", 1997).

Cosine similarity cannot distinguish a single occurrence of a term in a long text from many occurrences,
so the vote is calibrated together with the matched term count and the text length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count_if,
    explode,
    greatest,
    lit,
    log,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loanloom.llm.block_max import BlockMaxIndex, Vector
from loanloom.llm.learning import fit_logistic, sample_labels, sigmoid, get_valid_labels
from loanloom.llm.tasks import map_texts, sanitized_text
from loanloom.llm.words import NORMALIZATION_TABLE, Words, tally
from loanloom.sources.scratch import materialize

# Non-ASCII punctuation, such as quotation marks and dashes, to trim from both ends of a word.
PUNCTUATION = "¡¿«»‹›“”„‘’‚…–—"
CALIBRATION_PENALTY = 0.1
CALIBRATION_INPUTS = 4
_RESULT_SCHEMA = "score double, evidence array<struct<doc_id long, label int, similarity double>>, terms array<string>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Toxicity scoring settings. The index is capped at ``max_examples`` labelled texts and ``max_terms`` terms.

    A term must be over ``min_lift`` times as common in toxic examples as in clean ones, with a G statistic
    of at least ``min_association`` (by default, the critical value at p = 0.0001). The ``neighbours``
    nearest examples vote, and the top ``evidence`` of them are reported.
    """

    max_examples: int = 30_000
    max_terms: int = 4_096
    min_lift: float = 8.0
    min_association: float = 15.1
    neighbours: int = 15
    evidence: int = 3
    label: str = "toxic"


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Train on ``labels`` and return ``doc_id``, ``score``, ``predicted``, ``evidence`` and ``terms`` for each row.

    Each neighbour's vote is weighted by cosine similarity (1 minus its distance), and ``score`` is the
    calibrated probability. The score depends only on the text. An example with identical text is excluded
    from the vote, so a labelled document is scored like an unseen one. Document frequencies cover all rows.

    Null or empty texts get the baseline score for texts with no neighbours. Ties between neighbours are
    broken by text hash, and a score of exactly 0.5 predicts 1. Conflicting labels and labels other than
    0 and 1 are ignored; with no labels, all scores are 0. Training examples are deduplicated by text.
    Duplicate rows and null ids are scored like any other row, other columns are ignored, and empty
    input returns no rows.
    """
    sample = sample_labels(
        documents, get_valid_labels(labels, settings.label), settings.max_examples
    )
    examples = materialize(
        _deduplicate_examples(documents.select("doc_id", "text").join(sample, "doc_id"))
    )
    terms = _select_terms(examples, settings)
    vocabulary = terms["term"].combine_chunks().cast(pa.large_string())

    def vectorize(df: DataFrame, *passthrough_cols: str) -> DataFrame:
        content_hash = xxhash64(sanitized_text()).alias("content")
        schema = "terms array<int>, counts array<int>, n_words long"
        return map_texts(
            df,
            lambda texts: _count_terms(texts, vocabulary),
            schema,
            [*passthrough_cols, content_hash],
        )

    vectors = materialize(vectorize(documents, "doc_id"))
    example_vectors = (
        vectorize(examples, "doc_id", "label").toArrow().sort_by("content")
    )
    model = _KnnClassifier(
        example_vectors, terms, _compute_idf(vectors, len(vocabulary)), settings
    )
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    result_type = StructType.fromDDL(_RESULT_SCHEMA)

    @arrow_udf(result_type)
    def score_batch(
        hashes: pa.Array, term_ids: pa.Array, counts: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        results = map(
            broadcast_model.value.judge,
            *(col.to_numpy(False) for col in (hashes, term_ids, counts, lengths)),
        )
        return pa.array(results, to_arrow_type(result_type))

    scored = vectors.select(
        "doc_id", score_batch("content", "terms", "counts", "n_words").alias("verdict")
    )
    predicted = (F.col("verdict.score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "verdict.score", predicted, "verdict.evidence", "verdict.terms"
    )


class _KnnClassifier:
    """Nearest-neighbour index of labelled examples, with logistic calibration from votes to probabilities."""

    def __init__(
        self,
        examples: pa.Table,
        terms: pa.Table,
        idf: np.ndarray,
        settings: ToxicitySettings,
    ):
        self._settings = settings
        self._idf = idf
        self._terms = terms["term"].to_pylist()
        self._ids = examples["doc_id"].to_pylist()
        self._labels = examples["label"].to_numpy()
        self._numbers = {
            content_hash: index
            for index, content_hash in enumerate(examples["content"].to_pylist())
        }
        term_counts = list(
            zip(
                examples["terms"].to_numpy(), examples["counts"].to_numpy(), strict=True
            )
        )
        self._index = BlockMaxIndex(
            [self._vector(*example) for example in term_counts], len(idf)
        )

        # Leave-one-out calibration: exclude each example from its own vote, and any terms selected only because of it.
        is_stable = terms["is_firm"].to_numpy()
        lengths = examples["n_words"].to_numpy()
        features = np.zeros((len(term_counts), CALIBRATION_INPUTS))
        for index, (term_ids, counts) in enumerate(term_counts):
            term_mask = is_stable[term_ids] | (self._labels[index] == 0)
            neighbours, similarities = self._neighbours(
                term_ids[term_mask], counts[term_mask], index
            )
            features[index] = self._vote(
                neighbours, similarities, counts[term_mask].sum(), lengths[index]
            )
        self._intercept, self._slopes = _fit_calibration(features, self._labels)

    def judge(
        self, content_hash: int, term_ids: np.ndarray, counts: np.ndarray, n_words: int
    ) -> tuple[float, list, list]:
        """Return a text's score, nearest examples and matched terms, given its hash, term counts and length."""
        if not self._ids:
            return 0.0, [], []
        neighbours, similarities = self._neighbours(
            term_ids, counts, self._numbers.get(content_hash)
        )
        score = sigmoid(
            self._intercept
            + self._slopes @ self._vote(neighbours, similarities, counts.sum(), n_words)
        )
        nearest = zip(neighbours[: self._settings.evidence], similarities, strict=False)
        evidence = [
            (self._ids[index], self._labels[index], similarity)
            for index, similarity in nearest
        ]
        return score, evidence, [self._terms[term_id] for term_id in term_ids]

    def _vector(self, term_ids: np.ndarray, counts: np.ndarray) -> Vector:
        weights = (1 + np.log(counts)) * self._idf[term_ids]
        return term_ids, weights / np.sqrt(weights @ weights)

    def _neighbours(
        self, term_ids: np.ndarray, counts: np.ndarray, exclude: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._index.nearest(
            self._vector(term_ids, counts), self._settings.neighbours, exclude
        )

    def _vote(
        self,
        neighbours: np.ndarray,
        similarities: np.ndarray,
        occurrences: int,
        n_words: int,
    ) -> np.ndarray:
        """Return the calibration features: toxic vote indicator, toxic share, log term count and negative log length.

        All are 0 if no vote is toxic. Adding 1 to the share's denominator limits the effect of a few distant neighbours.
        """
        toxic_share = similarities @ self._labels[neighbours] / (1 + similarities.sum())
        if not toxic_share:
            return np.zeros(CALIBRATION_INPUTS)
        return np.array([1, toxic_share, np.log(occurrences), -np.log1p(n_words)])


def _fit_calibration(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a monotonic logistic model: more toxic votes, more terms or a shorter text never lower the score."""
    is_active = np.ones(CALIBRATION_INPUTS, bool)
    while True:
        intercept, slopes = fit_logistic(
            features * is_active, labels, CALIBRATION_PENALTY
        )
        is_negative = is_active[1:] & (slopes[1:] < 0)
        if not is_negative.any():
            return intercept, slopes
        is_active[1:] &= ~is_negative


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Keep one text per labelled id, then the smallest id per text. Drop texts with conflicting labels."""
    by_id = labelled.groupBy("doc_id", "label").agg(
        F.max(sanitized_text()).alias("text")
    )
    consistent_label = when(F.min("label") == F.max("label"), F.min("label"))
    return (
        by_id.groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), consistent_label.alias("label"))
        .dropna()
    )


def _tokenize(texts: list[bytes]) -> tuple[Words, pa.Array]:
    """Return the tokenized texts and the normalized term for each distinct word."""
    words = Words(text.translate(NORMALIZATION_TABLE) for text in texts)
    return words, pc.utf8_lower(pc.utf8_trim(words.distinct, PUNCTUATION))


def _count_terms(texts: list[bytes], vocabulary: pa.Array) -> tuple:
    words, normalized = _tokenize(texts)
    term_ids = pc.index_in(normalized, vocabulary).fill_null(-1).to_numpy()[words.codes]
    text_indices, terms, counts = tally(
        words.owners[term_ids >= 0], term_ids[term_ids >= 0]
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return (
        *(
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (terms, counts)
        ),
        words.counts,
    )


def _count_terms_by_label(texts: list[bytes], labels: pa.Array) -> tuple:
    """Return each term with its document frequency in toxic and in clean texts."""
    words, normalized = _tokenize(texts)
    encoded = normalized.dictionary_encode()
    text_indices, terms, _ = tally(
        words.owners, encoded.indices.to_numpy()[words.codes]
    )
    counts = np.bincount(
        2 * terms + labels.to_numpy()[text_indices],
        minlength=2 * len(encoded.dictionary),
    )
    return encoded.dictionary.cast(pa.string()), counts[1::2], counts[::2]


def _select_terms(examples: DataFrame, settings: ToxicitySettings) -> pa.Table:
    """Select the top terms by G statistic, sorted by ``term``.

    ``is_firm`` marks terms that would still qualify with one fewer toxic example.
    """
    n_toxic, n_clean = examples.agg(
        *(count_if(F.col("label") == label) for label in (1, 0))
    ).first()
    partial_counts = map_texts(
        examples,
        _count_terms_by_label,
        "term string, toxic long, clean long",
        inputs=["label"],
    )
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )
    clean = F.col("clean")

    def g_statistic(toxic: Column) -> Column:
        cells = [toxic, clean, n_toxic - toxic, n_clean - clean]
        marginals = [
            cells[0] + cells[1],
            cells[2] + cells[3],
            lit(n_toxic),
            lit(n_clean),
        ]
        return 2 * (
            sum(map(_x_log_x, [*cells, lit(n_toxic + n_clean)]))
            - sum(map(_x_log_x, marginals))
        )

    def meets_thresholds(toxic: Column) -> Column:
        exceeds_min_lift = toxic * n_clean > settings.min_lift * clean * n_toxic
        return exceeds_min_lift & (g_statistic(toxic) >= settings.min_association)

    toxic = F.col("toxic")
    ranked = counts.where(meets_thresholds(toxic) & (F.col("term") != "")).orderBy(
        g_statistic(toxic).desc(), "term"
    )
    selected = ranked.limit(settings.max_terms).select(
        "term", meets_thresholds(toxic - 1).alias("is_firm")
    )
    return selected.toArrow().sort_by("term")


def _x_log_x(count: Column) -> Column:
    return count * log(greatest(count, lit(1)))


def _compute_idf(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over all rows."""
    doc_counts = (
        vectors.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    frequencies = np.zeros(n_terms)
    frequencies[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    return 1 + np.log((1 + vectors.count()) / (1 + frequencies))
