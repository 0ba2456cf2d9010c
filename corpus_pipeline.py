"""Preprocessing pipeline that turns raw documents into token ids for training.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns. The first
stage filters out null and empty texts, and every stage accepts an empty DataFrame. See the individual
operators for other edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.llm.decontamination import drop_contaminated
from loanloom.llm.quality import drop_low_quality
from loanloom.llm.queries import read, get_site_columns, with_round_trip
from loanloom.llm.secret_scan import redact_secrets
from loanloom.llm.simhash import drop_near_duplicates
from loanloom.sources.scratch import materialize, release_materialized


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier."""
    return drop_low_quality(docs, read(spark, sf_dir, "labels"), *get_site_columns())


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and update ``n_chars``."""
    return redact_secrets(docs, length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text and compute digests of the token ids and the decoded text."""
    return with_round_trip(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage.

    Each result is released once the next is complete, so at most two copies of the corpus are stored at a time.
    """
    docs = read(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
