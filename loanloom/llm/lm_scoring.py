"""Fit a variable-order language model to a corpus, and score texts with it.

The model's root is a smoothed unigram distribution over the full vocabulary, which grows with the corpus
and stays in a DataFrame. Contexts are built one length at a time from exact counts, also in a DataFrame.
Only words and n-grams with a relative frequency of at least ``min_share`` are broadcast, at most
``1 / min_share`` per length. The rest are scored by joins, so the threshold affects the plan but never a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from loanloom.llm.grams import (
    END,
    LANE_BYTES,
    START,
    KeyBloomFilter,
    TokenBatch,
    count_ngrams,
    count_words,
    iter_token_batches,
    word_keys,
)
from loanloom.llm.key_index import NOT_FOUND, KeyIndex
from loanloom.llm.key_sums import sum_by_keys, sum_by_words
from loanloom.llm.packing import pack_numbers, pack_words
from loanloom.llm.suffix_tree import build_suffix_tree
from loanloom.llm.tasks import CHUNK_BYTES, map_texts
from loanloom.sources.scratch import materialize, release_materialized

# Stored and shuffled, a text's rare words and n-grams take several times its size. Scoring in parts limits disk usage.
SCORING_PARTS = 2
STEP_SPARK_CONF = {
    # Delete each step's shuffle files when the step ends, instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A task holds several off-heap copies of a batch, but processes only one chunk of it at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES),
    # Materialized tables are mostly hashes and scores, so dictionary encoding and compression are not worth the cost.
    "parquet.enable.dictionary": "false",
    "spark.sql.parquet.compression.codec": "uncompressed",
    # Prefer a shuffled hash join to a sort-merge join when all partitions on one side are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


@dataclass(frozen=True)
class TreeSettings:
    """Settings for fitting the suffix tree.

    A context has at most ``max_depth`` words, and an n-gram needs ``min_count`` occurrences regardless of corpus size.
    N-grams with a relative frequency of at least ``min_share`` are broadcast, and the rest are joined.
    ``pseudo_count`` smooths the root; ``smoothing`` and ``min_divergence`` are passed to ``build_suffix_tree``.
    """

    max_depth: int = 3
    min_share: float = 1e-6
    min_count: int = 5
    pseudo_count: float = 0.1
    smoothing: float = 10.0
    min_divergence: float = 3.0

    def __post_init__(self):
        if (
            min(self.min_share, self.pseudo_count, self.smoothing) <= 0
            or min(self.max_depth, self.min_divergence) < 0
        ):
            raise ValueError(
                "the share and both smoothings must be positive, the depth and divergence not negative"
            )


@dataclass(frozen=True)
class Unigrams:
    """The training vocabulary (``word``, ``key``, ``count``), with the total and distinct token counts."""

    counts: DataFrame
    tokens: int
    distinct: int
    pseudo_count: float

    def probability(self, count: np.ndarray | Column) -> np.ndarray | Column:
        """Return the smoothed probability of a token seen ``count`` times. Unseen tokens count as one extra word."""
        return (count + self.pseudo_count) / (
            self.tokens + self.pseudo_count * (self.distinct + 1)
        )


@dataclass(frozen=True)
class BroadcastModelPart:
    """The part of the model that is broadcast to every task, regardless of corpus size.

    ``words`` and ``grams`` hold the common rows of the root and the tree, each with a key index.
    ``in_tree`` is a Bloom filter over all keys of the tree, whose n-grams have up to ``longest`` tokens.
    """

    words: pa.Table
    word_index: KeyIndex
    grams: pa.Table
    gram_index: KeyIndex
    in_tree: KeyBloomFilter
    longest: int

    @cached_property
    def widths(self) -> np.ndarray:
        """Byte length of each word, with a trailing 0 for the ``NOT_FOUND`` index."""
        return np.append(pc.binary_length(self.words["word"]).to_numpy(), np.int32(0))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the unigram distribution, the broadcast part, and a DataFrame of the tree's rare n-grams."""

    unigrams: Unigrams
    common: BroadcastModelPart
    rare_grams: DataFrame


def fit_language_model(
    training: DataFrame, settings: TreeSettings = TreeSettings()
) -> LanguageModel:
    """Fit a model to every text in ``training``, including duplicates, one n-gram length at a time.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended.
    """
    with _with_step_conf(training.sparkSession):
        return _fit(training, settings)


@contextmanager
def _with_step_conf(spark: SparkSession) -> Iterator[None]:
    """Apply ``STEP_SPARK_CONF`` temporarily, restoring the previous configuration on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in STEP_SPARK_CONF}
    for key, value in STEP_SPARK_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _fit(training: DataFrame, settings: TreeSettings) -> LanguageModel:
    counts = count_words(training)
    n_tokens, n_distinct = (
        total or 0 for total in counts.agg(F.sum("count"), F.count("*")).first()
    )
    unigrams = Unigrams(counts, n_tokens, n_distinct, settings.pseudo_count)

    start_key = lit(word_keys(pa.array([START])).item())
    start_counts = counts.where(col("word") == END).withColumns(
        {"word": lit(START), "key": start_key}
    )
    frequent_words = counts.union(start_counts).where(
        col("count") >= settings.min_count
    )
    unigram_prob = unigrams.probability(col("count"))
    levels = [
        materialize(
            frequent_words.select("key", "count", unigram_prob.alias("probability"))
        )
    ]
    while len(levels) <= settings.max_depth and not levels[-1].isEmpty():
        levels.append(
            count_ngrams(
                training, len(levels) + 1, levels[-1], settings.min_count, n_tokens
            )
        )
    tree = build_suffix_tree(
        levels[0], levels[1:], settings.smoothing, settings.min_divergence
    )
    for level in levels:
        release_materialized(level)

    is_common = col("count") >= max(
        settings.min_count, math.ceil(settings.min_share * n_tokens)
    )
    words = (
        counts.where(is_common)
        .select("word", "key", log10(unigram_prob).alias("score"))
        .toArrow()
        .combine_chunks()
    )
    ngrams = tree.where(is_common).drop("count").toArrow().combine_chunks()
    common = BroadcastModelPart(
        words=words.drop_columns("key"),
        word_index=KeyIndex(words["key"].to_numpy()),
        grams=ngrams.drop_columns("key"),
        gram_index=KeyIndex(ngrams["key"].to_numpy()),
        in_tree=KeyBloomFilter(tree),
        longest=len(levels),
    )
    return LanguageModel(unigrams, common, tree.where(~is_common).drop("count"))


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every row with the language model.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score``, ``perplexity`` and ``mean_depth``.
    ``score`` is the text's log10 probability, with each token predicted from its longest retained
    context, whose average length is ``mean_depth``. ``base_score`` uses only the unigrams, and ``n_known``
    counts the tokens seen in training.

    A null or empty text consists of just the end token. Duplicate rows and null ids are scored like any other row,
    extra columns are ignored, and empty input returns no rows. A model fitted to no texts gives a score of 0.
    """
    model_broadcast = documents.sparkSession.sparkContext.broadcast(model.common)
    part_id = pmod(xxhash64("doc_id", "text"), lit(SCORING_PARTS))
    with _with_step_conf(documents.sparkSession):
        scored_parts = [
            _score_part(documents.where(part_id == i), model, model_broadcast)
            for i in range(SCORING_PARTS)
        ]
    model_broadcast.unpersist()
    return reduce(DataFrame.union, scored_parts)


def _score_part(
    documents: DataFrame,
    model: LanguageModel,
    model_broadcast: Broadcast[BroadcastModelPart],
) -> DataFrame:
    """Materialize the ``score_texts`` output for a subset of documents, and remove all intermediate data from disk."""
    schema = "n_tokens long, n_known long, base_score double, gain double, depths long, rare_words binary, rare_keys binary"
    partial_scores = map_texts(
        documents,
        lambda texts: _score_common_terms(model_broadcast.value, texts),
        schema,
        ["doc_id"],
    )
    # Materialize the row ids before using them, so a task retry cannot change them.
    rows = materialize(partial_scores.withColumn("row", monotonically_increasing_id()))

    # Run the joins sequentially, so their shuffle files are never on disk at the same time.
    word_sums = materialize(_score_rare_words(rows, model.unigrams))
    ngram_sums = materialize(_sum_rare_grams(rows, model.rare_grams))

    n_known = col("n_known") + coalesce("rare_known", lit(0)).cast("long")
    unseen_score = (col("n_tokens") - n_known) * math.log10(
        model.unigrams.probability(0)
    )
    base_score = col("base_score") + coalesce("rare_score", lit(0.0)) + unseen_score
    score = base_score + col("gain") + coalesce("rare_gain", lit(0.0))
    scores = (
        rows.join(word_sums, "row", "left")
        .join(ngram_sums, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            n_known.alias("n_known"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / col("n_tokens")).alias("perplexity"),
            ((col("depths") + coalesce("rare_depths", lit(0))) / col("n_tokens")).alias(
                "mean_depth"
            ),
        )
    )
    materialized_scores = materialize(scores)
    for df in (rows, word_sums, ngram_sums):
        release_materialized(df)
    return materialized_scores


def _score_rare_words(rows: DataFrame, unigrams: Unigrams) -> DataFrame:
    """For each ``row``, score (``rare_score``) and count (``rare_known``) the ``rare_words`` seen in training."""
    word_scores = unigrams.counts.withColumns(
        {"score": log10(unigrams.probability(col("count"))), "known": lit(1)}
    )
    sums = sum_by_words(
        rows.selectExpr("row", "rare_words AS keys"), word_scores, ["score", "known"]
    )
    return sums.toDF("row", "rare_score", "rare_known")


def _sum_rare_grams(rows: DataFrame, rare_grams: DataFrame) -> DataFrame:
    """For each ``row``, return ``rare_gain`` and ``rare_depths``, summed over its ``rare_keys`` found in the tree."""
    sums = sum_by_keys(
        rows.selectExpr("row", "rare_keys AS keys"), rare_grams, ["gain", "depth"]
    )
    return sums.toDF("row", "rare_gain", "rare_depths")


def _score_common_terms(common: BroadcastModelPart, texts: list[bytes]) -> tuple:
    """Return each text's sums over common words and n-grams, its rare words, and its candidate rare n-gram keys."""
    *sums, rare_words, rare_keys = zip(
        *(_score_token_batch(common, batch) for batch in iter_token_batches(texts)),
        strict=True,
    )
    return (
        *map(np.concatenate, sums),
        pa.concat_arrays(rare_words),
        pa.concat_arrays(rare_keys),
    )


def _score_token_batch(common: BroadcastModelPart, batch: TokenBatch) -> tuple:
    n_tokens = batch.sizes - 1
    base_score, n_rare, rare_words = _score_common_words(common, batch)
    by_length = (
        _score_common_ngrams(common, batch, *level)
        for level in enumerate(batch.grams(common.longest), start=1)
    )
    gains, depths, rare_keys = zip(*by_length, strict=True)
    rare_keys = pc.binary_join_element_wise(*rare_keys, b"")
    return (
        n_tokens,
        n_tokens - n_rare,
        base_score,
        sum(gains),
        sum(depths),
        rare_words,
        rare_keys,
    )


def _score_common_words(
    common: BroadcastModelPart, batch: TokenBatch
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's score over common words, its rare word count, and its packed rare words."""
    positions = np.flatnonzero(batch.fits(2))
    keys = batch.sequence.take(positions)
    widths = batch.widths.take(positions)
    indices = common.word_index.places(keys)
    # Key and byte length uniquely identify a short word, so only the other matches need a hash collision check.
    ambiguous = np.flatnonzero(
        (indices != NOT_FOUND)
        & ((widths > LANE_BYTES) | (widths != common.widths.take(indices)))
    )
    indices[ambiguous] = _lookup_word_indices(
        batch.spelled(positions[ambiguous]), keys[ambiguous], common
    )

    rare = np.flatnonzero(indices == NOT_FOUND)
    bounds = batch.bounds - np.arange(len(batch.bounds))
    n_rare = np.diff(np.searchsorted(rare, bounds))
    return (
        _sum_segments_by_index(common.words["score"], indices, bounds),
        n_rare,
        pack_words(batch.spelled(positions[rare]), n_rare),
    )


def _score_common_ngrams(
    common: BroadcastModelPart, batch: TokenBatch, length: int, keys: np.ndarray
) -> tuple:
    """Return each text's gain and depth over common n-grams of one length, and its other keys that may be in the tree."""
    candidates = np.flatnonzero(common.in_tree.may_have(keys) & batch.fits(length))
    keys = keys.take(candidates)
    bounds = np.searchsorted(candidates, batch.bounds)
    indices = common.gram_index.places(keys)
    rare = np.flatnonzero(indices == NOT_FOUND)
    gain, depth = (
        _sum_segments_by_index(common.grams[name], indices, bounds)
        for name in ("gain", "depth")
    )
    return (
        gain,
        depth,
        pack_numbers(keys.take(rare), np.diff(np.searchsorted(rare, bounds))),
    )


def _take_or_zero(values: pa.ChunkedArray, indices: np.ndarray) -> np.ndarray:
    """Return the values at ``indices``, with 0 for ``NOT_FOUND``."""
    if not len(values):
        return np.zeros(len(indices), values.type.to_pandas_dtype())
    return values.to_numpy().take(indices) * (indices != NOT_FOUND)


def _sum_segments_by_index(
    values: pa.ChunkedArray, indices: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sum the values at ``indices`` for each segment between consecutive ``bounds``. ``NOT_FOUND`` counts as 0."""
    gathered = _take_or_zero(values, indices)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums = np.zeros(len(bounds) - 1, gathered.dtype)
    sums[non_empty] = np.add.reduceat(gathered, bounds[non_empty])
    return sums


def _lookup_word_indices(
    words: pa.Array, keys: np.ndarray, common: BroadcastModelPart
) -> np.ndarray:
    """Return each word's index among the common words, or ``NOT_FOUND`` unless both its key and its bytes match."""
    indices = common.word_index.places(keys)
    candidates = (
        common.words["word"]
        .take(pa.array(indices, mask=indices == NOT_FOUND))
        .cast(words.type)
    )
    return np.where(
        pc.equal(candidates, words).fill_null(False).to_numpy(), indices, NOT_FOUND
    )
