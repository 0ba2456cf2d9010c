"""Tests for the built-in reports and the corpus pipeline on sample and empty corpora."""

import hashlib
import re
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from loanloom.llm import queries, queries_sql
from loanloom.llm.vocabularies import tokenizer_path
from loanloom.session import run_concurrently
from loanloom.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import (
    assert_same_rows,
    compute_pairwise_auc,
    run_duckdb_sql,
    to_pandas,
)

REPORTS = (
    queries.token_counts,
    queries.near_duplicates,
    queries.quality_rules,
    queries.secret_findings,
    queries.license_findings,
    queries.quality_scores,
    queries.byte_pair_round_trip,
    queries.benchmark_overlap,
    queries.language_model_scores,
    queries.toxicity_scores,
)
# Maps each base secret kind to (regex, capture group to check, minimum length of that group).
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def sample(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def sha256_hex(content):
    return hashlib.sha256(content).hexdigest()


def secrets_in(text):
    findings = [
        (match.start(), f"{kind}:{match.start()}:{match.end()}")
        for kind, (pattern, group, min_length) in SECRET_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return ",".join(span for _, span in sorted(findings, key=lambda entry: entry[0]))


@pytest.mark.parametrize("rows", [0, 2])
def test_reports_preserve_row_count_for_empty_and_all_null_tables(
    spark, small_dir, tmp_path, rows
):
    for name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist([{}] * rows, schema), tmp_path / f"{name}.parquet"
        )
    row_counts = run_concurrently(
        spark,
        lambda job: len(job(spark, str(tmp_path)).collect()),
        [corpus_pipeline.run, *REPORTS],
    )
    assert row_counts == [0] + [rows] * len(REPORTS)


def test_benchmark_overlap_matches_reference_sql(spark, medium_dir):
    expected = run_duckdb_sql(medium_dir, queries_sql.BENCHMARK_OVERLAP_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, medium_dir), expected)


def test_secret_digests_match_reference_regex_search(spark, medium_dir):
    findings = to_pandas(queries.secret_findings(spark, medium_dir)).merge(
        sample(medium_dir)
    )
    spans = findings.text.map(secrets_in)
    assert list(findings.base_sha256) == [
        sha256_hex(doc_spans.encode()) for doc_spans in spans
    ]
    assert (
        list(findings.n_assign) == list(spans.str.count("assign"))
        and findings.n_assign.any()
    )


def test_language_model_outperforms_unigram_baseline_on_holdout(spark, medium_dir):
    scored = to_pandas(queries.language_model_scores(spark, medium_dir))
    training = scored[~scored.held_out]
    held_out = scored[scored.held_out]
    assert set(scored.train_tokens) == {
        training.n_tokens.sum()
    } and training.n_known.equals(training.n_tokens)
    assert held_out.score.sum() > held_out.base_score.sum()


def test_toxicity_scores_have_high_auc_and_few_false_positives_on_holdout(
    spark, medium_dir
):
    scored = (
        to_pandas(queries.toxicity_scores(spark, medium_dir))
        .merge(sample(medium_dir, "labels"))
        .query("held_out")
    )
    assert compute_pairwise_auc(scored.toxic, scored.score) >= 0.8
    assert scored[scored.toxic == 0].predicted.mean() <= 0.02


def test_every_pipeline_stage_takes_effect(spark, medium_dir):
    edge_case_df = create_documents_df(
        spark, [(doc_id and -abs(doc_id), text) for doc_id, text in EDGE_CASE_ROWS]
    )
    stage_dfs = [
        queries.read(spark, medium_dir).unionByName(
            edge_case_df, allowMissingColumns=True
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], medium_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, decontaminated, redacted, encoded = map(
        to_pandas, stage_dfs
    )

    labels = sample(medium_dir, "labels")
    assert (labels.doc_id.isin(filtered.doc_id) == labels.quality).mean() >= 0.95
    assert (
        len(raw)
        > len(filtered)
        > len(deduplicated)
        > len(decontaminated)
        == len(redacted)
        and deduplicated.text.is_unique
    )
    contaminated_ids = (
        run_duckdb_sql(medium_dir, queries_sql.BENCHMARK_OVERLAP_SQL)
        .to_pandas()
        .query("contaminated")
        .doc_id
    )
    assert set(decontaminated.doc_id.dropna()) == set(
        deduplicated.doc_id.dropna()
    ) - set(contaminated_ids)
    assert any(map(secrets_in, decontaminated.text)) and not any(
        map(secrets_in, redacted.text)
    )
    assert {text for text in decontaminated.text if not secrets_in(text)} <= set(
        redacted.text
    )

    reference_tokenizer = Tokenizer.from_file(
        str(tokenizer_path(queries.BYTE_PAIR_TOKENIZER))
    )
    token_ids = [reference_tokenizer.encode(text).ids for text in redacted.text]
    assert sorted(encoded.ids_sha256) == sorted(
        sha256_hex(struct.pack(f"<{len(ids)}I", *ids)) for ids in token_ids
    )
    assert sorted(encoded.decoded_sha256) == sorted(
        sha256_hex(text.encode()) for text in redacted.text
    )
