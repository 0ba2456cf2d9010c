"""Tests for secret scanning, the blob ledger and redaction. All credentials are fake."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, struct, transform

from loanloom.llm import secret_scan
from loanloom.llm.secret_rules import BASE_RULES, FORMAT_RULES
from loanloom.llm.secret_scan import BlobLedger, redact_secrets, scan_secrets
from loanloom.llm.sieve import DEFAULT_FILTER_BYTES, FILTER_SIZE_CONF_KEY
from tests.llm.corpus import EDGE_CASE_ROWS, assert_rows_equal, create_documents_df
from tests.support import create_df, setting

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X" * 16
# Each case is (text, expected findings as (kind, start, end), expected redacted text).
CASES = [
    (
        f'😀 token = "{HEX}" é',
        [("assign", 2, 43), ("hex", 11, 43)],
        '😀 token = "[REDACTED]" é',
    ),
    (
        f"{ACCESS} {ACCESS[:-1]} {HEX[:23]}",
        [("access", 0, 20)],
        f"[REDACTED] {ACCESS[:-1]} {HEX[:23]}",
    ),
    (
        "PassWord:abcdef\napi_key=abcde",
        [("assign", 0, 15)],
        "PassWord:[REDACTED]\napi_key=abcde",
    ),
    (HEX + ACCESS, [("hex", 0, 32), ("access", 32, 52)], "[REDACTED]"),
    ("token:token: abcdefgh", [], "token:token: abcdefgh"),
    ("to\N{KELVIN SIGN}en=abcdefgh", [], "to\N{KELVIN SIGN}en=abcdefgh"),
    (
        "ftp://me:madeup@example.org",
        [("url_password", 3, 16)],
        "ftp://me:[REDACTED]@example.org",
    ),
] * 12
SECRETS_BY_FORMAT = {
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----",
    "jwt": ".".join(["eyJ" + "x" * 10] * 3),
    "bearer": "Authorization: Bearer " + "x" * 16,
    "url_password": "://me:madeup@",
    "github": "ghp_" + "x" * 36,
    "google": "AIza" + "x" * 35,
    "slack": "xoxb-" + "0" * 12,
    "stripe": "sk_live_" + "x" * 16,
}


@pytest.fixture(scope="module")
def documents(spark):
    return create_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            *((doc_id, case[0]) for doc_id, case in enumerate(CASES)),
            (0, CASES[0][0]),
        ],
    )


@pytest.mark.parametrize("rule", FORMAT_RULES, ids=lambda rule: rule.kind)
def test_format_rule_matches_entire_secret(rule):
    assert [span[:2] for span in rule.spans(f"a {SECRETS_BY_FORMAT[rule.kind]} b")] == [
        (2, 2 + len(SECRETS_BY_FORMAT[rule.kind]))
    ]


@pytest.mark.usefixtures("at_scale")
def test_scan_returns_findings_for_every_row(documents):
    spans = transform(
        "findings",
        lambda finding: struct(finding["kind"], finding["start"], finding["end"]),
    )
    expected = [
        *((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS),
        *enumerate(case[1] for case in CASES),
        (0, CASES[0][1]),
    ]
    assert_rows_equal(scan_secrets(documents).select("doc_id", spans), expected)


def test_redaction_changes_only_secrets(documents):
    redacted_df = redact_secrets(documents, length_column="n_chars")
    assert redacted_df.dtypes == documents.dtypes
    expected_texts = [
        *EDGE_CASE_ROWS,
        *enumerate(case[2] for case in CASES),
        (0, CASES[0][2]),
    ]
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in expected_texts
    ]
    assert_rows_equal(redacted_df.select("doc_id", "text", "n_chars"), expected)


def test_incremental_scan_processes_only_new_blob_rule_pairs(
    spark, folder, monkeypatch
):
    history = [
        ("a.cfg", 1, HEX),
        ("a.cfg", 2, "clean"),
        ("copy.cfg", 2, HEX),
        ("a.cfg", 3, ACCESS),
    ]

    def scan(versions, rules):
        ledger = BlobLedger(spark, folder("ledger"))
        versions_df = create_df(
            spark, "path string, revision int, text string", *versions
        )
        findings_df = scan_secrets(
            versions_df, ledger, rules, ["path", "revision"]
        ).filter(size("findings") > 0)
        pair_count = ledger.entries().agg(F.sum(size("rules"))).first()[0]
        return pair_count, {(row.path, row.revision) for row in findings_df.collect()}

    def raise_interrupted(*args):
        raise InterruptedError

    assert scan(history[:3], BASE_RULES) == (2 * 3, {("a.cfg", 1), ("copy.cfg", 2)})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(secret_scan, "move", raise_interrupted)
        scan(history, BASE_RULES)
    assert scan(history, BASE_RULES) == (
        3 * 3,
        {("a.cfg", 1), ("copy.cfg", 2), ("a.cfg", 3)},
    )
    stricter_rules = [*BASE_RULES[:2], replace(BASE_RULES[2], min_length=40)]
    assert scan(history, stricter_rules) == (3 * 3 + 3, {("a.cfg", 3)})


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("sieve_bytes", [1, DEFAULT_FILTER_BYTES])
def test_each_blob_is_scanned_once_regardless_of_filter_saturation(spark, sieve_bytes):
    versions_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "concat('token=madeup', id % 20000) AS text"
    )
    ledger = BlobLedger(spark)
    with setting(spark, FILTER_SIZE_CONF_KEY, sieve_bytes):
        assert (
            scan_secrets(versions_df, ledger).filter(size("findings") == 1).count()
            == 30_000
        )
    assert ledger.entries().count() == 20_000
