"""Test n-gram Bloom filters, n-gram counts and the resource usage of language model scoring."""

from collections import Counter
from itertools import pairwise

import numpy as np
from pyspark.sql.functions import xxhash64
from pyspark.sql.classic.dataframe import DataFrame

from loanloom.llm import lm_scoring
from loanloom.llm.grams import KeyBloomFilter, TokenBatch, count_ngrams
from loanloom.llm.tasks import CHUNK_BYTES
from loanloom.sources.files import exists
from tests.llm.corpus import create_documents_df
from tests.support import create_df, get_physical_plan, collect_sorted_rows

TEXTS = [f"w{i % 7} w{i % 5} w{i % 7} w{i}" for i in range(60)]


def test_bloom_filter_contains_all_keys_without_exploding_rows(spark, monkeypatch):
    keys_df = spark.range(20_000).select(xxhash64("id").alias("key"))
    keys = keys_df.toArrow()["key"].to_numpy()
    plans = []
    original_collect = DataFrame.collect
    monkeypatch.setattr(
        DataFrame,
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or original_collect(df),
    )
    bloom_filter = KeyBloomFilter(keys_df)
    assert plans and not [plan for plan in plans if "Generate" in plan]
    assert (
        bloom_filter.may_have(keys).all() and bloom_filter.may_have(~keys).mean() < 0.01
    )


def test_bigrams_are_counted_once_across_passes(spark):
    sequences = [TokenBatch([text.encode()]).sequence.tolist() for text in TEXTS]
    words_df = create_df(
        spark, "key long", *((key,) for key in set().union(*sequences))
    )
    counts_df = count_ngrams(
        create_documents_df(spark, enumerate(TEXTS)), 2, words_df, 2, 300
    )
    expected = Counter(
        bigram for sequence in sequences for bigram in pairwise(sequence)
    )
    assert collect_sorted_rows(counts_df.drop("key")) == sorted(
        (*bigram, count) for bigram, count in expected.items() if count >= 2
    )


def test_scoring_limits_batch_size_and_processes_rare_ngrams_in_chunks(
    spark, monkeypatch
):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_sum_rare_grams = lm_scoring._sum_rare_grams
    original_value = spark.conf.get(conf_key)
    row_counts = []
    input_files = []

    def spy_sum_rare_grams(df, ngrams):
        assert spark._jconf.arrowMaxBytesPerBatch() <= CHUNK_BYTES
        assert not [file for file in input_files if exists(spark, file)]
        row_counts.append(df.count())
        input_files.extend(df.inputFiles())
        return original_sum_rare_grams(df, ngrams)

    monkeypatch.setattr(lm_scoring, "_sum_rare_grams", spy_sum_rare_grams)
    model = lm_scoring.fit_language_model(create_documents_df(spark, []))
    scores_df = lm_scoring.score_texts(
        create_documents_df(spark, enumerate(TEXTS)), model
    )
    assert collect_sorted_rows(scores_df.select("doc_id")) == [
        (doc_id,) for doc_id in range(len(TEXTS))
    ]
    assert max(row_counts) < sum(row_counts) == len(TEXTS)
    assert spark.conf.get(conf_key) == original_value
