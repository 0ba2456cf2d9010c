"""Predefined corpus reports that run with production parameters over a directory of tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels``
(``doc_id``, ``quality``, ``toxic``) and ``benchmark`` (``item_id``, ``text``). Every report returns one row
per document. Large outputs are reported as SHA-256 digests so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from loanloom.llm import bpe
from loanloom.llm.decontamination import find_contamination
from loanloom.llm.fertility import apply_quality_rules
from loanloom.llm.licenses import scan_licenses
from loanloom.llm.lm_scoring import fit_language_model, score_texts
from loanloom.llm.quality import score_quality
from loanloom.llm.secret_rules import BASE_RULES
from loanloom.llm.secret_scan import scan_secrets
from loanloom.llm.simhash import find_near_duplicate_groups
from loanloom.llm.token_counts import count_tokens
from loanloom.llm.toxicity import score_toxicity
from loanloom.llm.vocabularies import read_word_pieces, tokenizer_path

WORD_PIECE_VOCABULARY = "piece_bpe_32k.model"
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_MODEL_FOLDS = 10
TOXICITY_FOLDS = 5


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_site_columns() -> tuple[Column, Column]:
    """Return the host and path columns. Documents have no URL, so source and language are used instead."""
    return col("source"), col("lang")


def is_held_out(num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` is divisible by ``num_folds``. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(False))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using greedy word-piece tokenization."""
    return count_tokens(
        read(spark, data_dir), read_word_pieces(tokenizer_path(WORD_PIECE_VOCABULARY))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and near-duplicate group (linked at Hamming distance <= 4)."""
    return find_near_duplicate_groups(read(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and tokenizer fertility, and whether it passes the quality rules."""
    return apply_quality_rules(
        read(spark, data_dir), [tokenizer_path(name) for name in FERTILITY_VOCABULARIES]
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match counts per base rule, a digest of those matches, and all matches as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = transform(
            findings,
            lambda match: concat_ws(":", match["kind"], match["start"], match["end"]),
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, comma-separated, and its matches as ``license:start:end``."""
    spans = transform(
        "matches",
        lambda match: concat_ws(":", match["license"], match["start"], match["end"]),
    )
    return scan_licenses(read(spark, data_dir)).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
        array_join(spans, ",").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, based on its text and site, and whether it is kept."""
    return score_quality(
        read(spark, data_dir), read(spark, data_dir, "labels"), *get_site_columns()
    )


def with_round_trip(documents: DataFrame) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the ids and the decoded text."""
    return bpe.round_trip(
        documents, bpe.read_codec(tokenizer_path(BYTE_PAIR_TOKENIZER))
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with BPE. Token ids are hashed as little-endian 32-bit integers."""
    return with_round_trip(read(spark, data_dir)).drop("token_ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 13-grams, and a digest of the matched item ids."""
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on 90% of the corpus."""
    documents = read(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = fit_language_model(documents.filter(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.unigrams.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
        "mean_depth",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, nearest neighbors and indicative terms, training on 80% of the labels."""
    held_out = is_held_out(TOXICITY_FOLDS)
    scored = score_toxicity(
        read(spark, data_dir), read(spark, data_dir, "labels").filter(~held_out)
    )
    neighbors = transform(
        "evidence",
        lambda neighbor: concat_ws(
            ":",
            neighbor["doc_id"],
            neighbor["label"],
            F.round(neighbor["similarity"], 3),
        ),
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        array_join(neighbors, ",").alias("evidence"),
        array_join("terms", ",").alias("terms"),
    )
