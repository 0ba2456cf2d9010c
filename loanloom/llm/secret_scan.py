"""Incremental secret scanning across all document versions.

Each version's text is a blob, content-addressed by its SHA-256. A ledger records which rule versions have
run on each blob, along with their findings. A scan processes only the missing (blob, rule) pairs, so
duplicate or unchanged texts are scanned once, and only new or edited rules run on previously scanned blobs.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    flatten,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from loanloom.llm.joins import join_annotations
from loanloom.llm.secret_rules import STANDARD_RULES, SecretRule
from loanloom.llm.sieve import split_by_membership
from loanloom.llm.tasks import map_texts, sanitized_text
from loanloom.operators.skew import skew_aware_join
from loanloom.sources.files import list_names, move, generate_unique_name
from loanloom.sources.scratch import (
    materialize,
    new_scratch_path,
    create_small_dataframe,
)

REDACTION_MARKER = "[REDACTED]"
_POSITION_FIELDS = ("start", "end", "secret_start", "secret_end")
_FINDINGS_SCHEMA = f"findings array<struct<rule long, {', '.join(f'{name} int' for name in _POSITION_FIELDS)}>>"


class BlobLedger:
    """A directory of scan results. Each entry has a ``blob``, the ``rules`` run on it and their ``findings``.

    Findings are stored as offsets, so the ledger contains no secrets. Each scan is committed atomically,
    and concurrent scans at worst write duplicate entries.
    """

    SCHEMA = f"blob binary, rules array<long>, {_FINDINGS_SCHEMA}"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        """Open the ledger in ``folder``, or a temporary one that lasts only as long as the application."""
        self._spark = spark
        self._folder = folder or new_scratch_path(spark, "ledger")

    def entries(self) -> DataFrame:
        """Return the entries of all committed scans."""
        paths = [
            f"{self._folder}/{name}"
            for name in list_names(self._spark, self._folder)
            if name.startswith("scan-")
        ]
        if not paths:
            return create_small_dataframe(self._spark, [], self.SCHEMA)
        return self._spark.read.schema(self.SCHEMA).parquet(*paths)

    def append(self, entries: DataFrame) -> None:
        """Commit the entries of one scan."""
        name = generate_unique_name("scan")
        entries.write.parquet(f"{self._folder}/_{name}")
        move(self._spark, f"{self._folder}/_{name}", f"{self._folder}/{name}")


def scan_secrets(
    documents: DataFrame,
    ledger: BlobLedger | None = None,
    rules: Sequence[SecretRule] = STANDARD_RULES,
    location_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``location_columns``, such as path and revision, with its ``blob`` and ``findings``.

    Each finding has a ``kind``, the match offsets ``start`` and ``end``, and the secret offsets
    ``secret_start`` and ``secret_end``. Offsets are zero-based, end-exclusive and measured in code
    points. Findings are sorted by start offset, then by rule order.

    Null and empty texts share one blob with no findings. Duplicate rows and rows with null locations get
    their blob's findings like any other row. Other columns are ignored, and empty input returns no rows.
    """
    blob_refs, findings = _update_ledger(documents, ledger, rules, location_columns)
    return skew_aware_join(blob_refs, findings, ["blob"], "left").select(
        "location.*",
        lower(F.hex("blob")).alias("blob"),
        coalesce("findings", array()).alias("findings"),
    )


def redact_secrets(
    documents: DataFrame,
    ledger: BlobLedger | None = None,
    rules: Sequence[SecretRule] = STANDARD_RULES,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``[REDACTED]``, preserving all rows and columns.

    Overlapping or adjacent secrets are merged into one marker, and ``length_column`` is updated to the
    new length. Rows without secrets, including those with null text, are unchanged.
    """
    _, findings = _update_ledger(documents, ledger, rules, ["doc_id"])
    annotated, findings_column = join_annotations(documents, _content_hash(), findings)
    is_clean = col(findings_column).isNull()
    annotated = annotated.withColumn(
        "text",
        when(is_clean, col("text")).otherwise(_redact_text(col(findings_column))),
    )
    if length_column:
        annotated = annotated.withColumn(
            length_column, when(is_clean, col(length_column)).otherwise(length("text"))
        )
    return annotated.drop(findings_column)


def _content_hash() -> Column:
    return unhex(sha2(sanitized_text(), 256))


def _update_ledger(
    documents: DataFrame,
    ledger: BlobLedger | None,
    rules: Sequence[SecretRule],
    location_columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Scan pending blobs. Return each row's blob reference, and the findings of each blob that has any."""
    ledger = ledger or BlobLedger(documents.sparkSession)
    rule_versions = lit([rule.version for rule in rules]).cast("array<long>")
    location_hash = xxhash64(*location_columns).alias("holder")
    blob_refs = materialize(
        documents.select(
            _content_hash().alias("blob"),
            location_hash,
            struct(*location_columns).alias("location"),
        )
    )

    # Read each pending blob from a single location, so its duplicates are never shuffled into one task.
    refs_and_entries = blob_refs.drop("location").unionByName(
        ledger.entries().drop("findings"), allowMissingColumns=True
    )
    pending_rules = array_except(rule_versions, flatten(collect_set("rules")))
    blobs = refs_and_entries.groupBy("blob").agg(
        F.min("holder").alias("holder"), pending_rules.alias("rules")
    )
    pending_blobs = materialize(
        blobs.filter(col("holder").isNotNull() & (size("rules") > 0))
    )
    if not pending_blobs.isEmpty():
        texts = _get_texts_to_scan(
            documents.select(location_hash, "text"),
            blob_refs.drop("location"),
            pending_blobs,
            rule_versions,
        )
        scanned = map_texts(
            texts,
            lambda *chunk: [_scan(rules, *chunk)],
            _FINDINGS_SCHEMA,
            ["blob", "rules"],
            ["rules"],
        )
        ledger.append(scanned)
    return blob_refs, materialize(
        _get_current_findings(
            ledger.entries(), rule_versions, [rule.kind for rule in rules]
        )
    )


def _get_texts_to_scan(
    texts: DataFrame,
    blob_refs: DataFrame,
    pending_blobs: DataFrame,
    rule_versions: Column,
) -> DataFrame:
    """Return the ``text`` of each pending blob with the ``rules`` that still need to run on it.

    Texts known to need every rule are scanned without a shuffle, and those known to need none are
    filtered out before it. Only the remaining texts are joined to ``pending_blobs``.
    """
    join_keys = ["blob", "holder"]
    new_blobs = pending_blobs.filter(col("rules") == rule_versions)
    other_locations = materialize(
        skew_aware_join(blob_refs, new_blobs, join_keys, "left_anti").select("holder")
    )
    new_texts, remaining_texts = split_by_membership(
        texts, col("holder"), other_locations
    )
    candidates = split_by_membership(
        remaining_texts, col("holder"), pending_blobs.select("holder")
    ).possible
    joined = skew_aware_join(
        candidates.withColumn("blob", _content_hash()),
        pending_blobs,
        join_keys,
        key_source=blob_refs,
    )
    return joined.unionByName(
        new_texts.withColumns({"blob": _content_hash(), "rules": rule_versions})
    )


def _scan(
    rules: Sequence[SecretRule], texts: list[bytes], pending_rules: pa.ListArray
) -> list[list[tuple]]:
    """Run each text's pending rules, prefiltering with RE2 and extracting offsets with ``re``."""
    findings: list[list[tuple]] = [[] for _ in texts]
    strings = pa.array(texts, pa.large_string())
    text_indices = pc.list_parent_indices(pending_rules).to_numpy()
    versions = pending_rules.flatten().to_numpy()
    for rule in rules:
        version = rule.version
        pending_indices = text_indices[versions == version]
        for i in pending_indices[
            pc.match_substring_regex(
                strings.take(pending_indices), rule.pattern
            ).to_numpy(False)
        ]:
            findings[i].extend(
                (version, *span) for span in rule.spans(texts[i].decode())
            )
    return findings


def _get_current_findings(
    entries: DataFrame, rule_versions: Column, kinds: list[str]
) -> DataFrame:
    def add_sort_key(finding: Column) -> Column:
        rule_index = array_position(rule_versions, finding["rule"]).cast("int")
        return when(
            rule_index > 0,
            struct(
                finding["start"], rule_index.alias("place"), finding.alias("finding")
            ),
        )

    def format_finding(entry: Column) -> Column:
        kind = element_at(lit(kinds).cast("array<string>"), entry["place"])
        return struct(
            kind.alias("kind"),
            *(entry["finding"][name].alias(name) for name in _POSITION_FIELDS),
        )

    distinct_findings = array_distinct(flatten(collect_set("findings")))
    findings = transform(
        sort_array(array_compact(transform(distinct_findings, add_sort_key))),
        format_finding,
    )
    by_blob = (
        entries.filter(size("findings") > 0)
        .groupBy("blob")
        .agg(findings.alias("findings"))
    )
    return by_blob.filter(size("findings") > 0)


def _redact_text(findings: Column) -> Column:
    """Join the text segments between secrets with the redaction marker.

    With start and end offsets sorted independently, each segment runs from one end to the next start.
    """

    def join_segments(characters: Column) -> Column:
        starts = concat(array(lit(0)), sort_array(findings["secret_end"]))
        ends = concat(sort_array(findings["secret_start"]), array(size(characters)))

        def extract_segment(start: Column, end: Column) -> Column:
            is_gap = (start < end) | (start == 0) | (end == size(characters))
            return when(
                is_gap, array_join(F.slice(characters, start + 1, end - start), "")
            )

        return array_join(zip_with(starts, ends, extract_segment), REDACTION_MARKER)

    return transform(array(split(sanitized_text(), "")), join_segments)[0]
