"""Tests for language model overhead per pass, task and materialized table. All texts are synthetic."""

import gc

import pyarrow as pa
import pyarrow.parquet as pq

from loanloom.llm import grams, lm_scoring
from loanloom.llm.tasks import map_texts
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import setting

TEXTS = [f"w{i % 3} w{i % 2} w{i % 3} unabridged w{i}" for i in range(60)]
PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"


def test_texts_are_tokenized_once_per_ngram_order(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        grams, "map_texts", lambda *args: calls.append(args) or map_texts(*args)
    )
    model = lm_scoring.fit_language_model(
        create_documents_df(spark, enumerate(TEXTS)), lm_scoring.TreeSettings(1)
    )
    assert len(calls) == model.common.longest == 2


def test_scores_are_independent_of_batch_size(spark, monkeypatch):
    settings = lm_scoring.TreeSettings(min_share=0.07)
    broadcast_part = lm_scoring.fit_language_model(
        create_documents_df(spark, enumerate(TEXTS)), settings
    ).common
    texts = [(text or "").encode() for _, text in [*EDGE_CASE_ROWS, *enumerate(TEXTS)]]

    def score_in_batches(batch_bytes):
        monkeypatch.setattr(grams, "PIECE_BYTES", batch_bytes)
        return len(list(grams.iter_token_batches(texts))), [
            pa.array(column).to_pylist()
            for column in lm_scoring._score_common_terms(broadcast_part, texts)
        ]

    (large_batch_count, large_batch_result), (small_batch_count, small_batch_result) = (
        score_in_batches(1 << 30),
        score_in_batches(50),
    )
    assert (
        large_batch_count == 1
        and small_batch_count > 20
        and small_batch_result == large_batch_result
    )
    assert all(map(any, large_batch_result))


def test_reused_worker_excludes_imports_from_garbage_collection(spark):
    num_tasks = 5 * spark.sparkContext.defaultParallelism
    df = spark.range(0, num_tasks, 1, num_tasks).selectExpr("'rain' AS text")
    freeze_counts_df = map_texts(
        df, lambda texts: [[gc.get_freeze_count()]], "frozen long"
    )
    assert max(row.frozen for row in freeze_counts_df.collect()) > 10_000


def test_model_is_written_uncompressed_and_session_codec_is_preserved(spark):
    with setting(spark, PARQUET_CODEC_KEY, "gzip"):
        model = lm_scoring.fit_language_model(
            create_documents_df(spark, enumerate(TEXTS)), lm_scoring.TreeSettings(0)
        )
        assert spark.conf.get(PARQUET_CODEC_KEY) == "gzip"
    files = model.unigrams.counts.inputFiles()
    row_groups = [
        group
        for file in files
        for group in pq.read_metadata(file).to_dict()["row_groups"]
    ]
    assert {
        column["compression"] for group in row_groups for column in group["columns"]
    } == {"UNCOMPRESSED"}
