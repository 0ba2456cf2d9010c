"""SimHash near-duplicate detection (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, lpad, struct
from xxhash import xxh64_intdigest

from loanloom.llm.components import connected_components
from loanloom.llm.hamming_balls import link_fingerprints
from loanloom.llm.joins import join_annotations, row_key, anti_join_by_key
from loanloom.llm.tasks import map_texts
from loanloom.operators.columns import get_unique_column_name
from loanloom.operators.skew import skew_aware_join
from loanloom.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHINGLE_SEED = 42


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bits set in more than half of a text's shingle hashes, as a signed 64-bit integer.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[start:] for start in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` and ``component_size`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Fingerprints are deduplicated before the search.

    Null and empty texts have fingerprint 0 and are linked like any other; tied bits resolve to 0.
    Duplicate rows are all counted. ``component_id`` is null only if every id in the component is null.
    Other columns are ignored, and empty input returns no rows.
    """
    clustered = _with_components(documents, ["doc_id"], shingle_words, max_distance)
    component_stats = clustered.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("component_size")
    )
    duplicate_groups = materialize(component_stats.filter(col("component_size") > 1))
    return skew_aware_join(clustered, duplicate_groups, ["component"], "left").select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by a hash of the
    text, and arbitrarily among rows with the same id and text.
    """
    clustered = _with_components(
        documents, [row_key().alias("key")], shingle_words, max_distance
    )
    sort_key = struct(col("key.doc_id").isNull().alias("nameless"), "key")
    canonical_keys = (
        clustered.groupBy("component")
        .agg(F.min(sort_key)["key"].alias("key"))
        .select("key", lit(True).alias("is_best"))
    )
    key_counts = clustered.groupBy("key").count().join(canonical_keys, "key", "left")
    duplicate_keys = materialize(
        key_counts.filter(col("is_best").isNull() | (col("count") > 1)).select(
            "key", "is_best"
        )
    )

    unique_rows = anti_join_by_key(documents, row_key(), duplicate_keys.select("key"))
    if duplicate_keys.filter("is_best").isEmpty():
        return unique_rows
    annotated, is_best_column = join_annotations(
        documents, row_key(), materialize(duplicate_keys.filter("is_best"))
    )
    key_column = get_unique_column_name("key", annotated)
    deduplicated = (
        annotated.filter(col(is_best_column))
        .withColumn(key_column, row_key())
        .dropDuplicates([key_column])
    )
    return unique_rows.union(deduplicated.drop(key_column, is_best_column))


def _with_components(
    documents: DataFrame,
    passthrough: Sequence[Column | str],
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's ``passthrough`` columns, ``fingerprint`` and ``component`` (a representative fingerprint)."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("a shingle needs a word, and a distance cannot be negative")

    def fingerprint_batch(texts: list[bytes]) -> list[list[int]]:
        return [[compute_simhash(text, shingle_words) for text in texts]]

    fingerprints = materialize(
        map_texts(documents, fingerprint_batch, "fingerprint long", passthrough)
    )
    edges = link_fingerprints(
        materialize(fingerprints.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    joined = skew_aware_join(fingerprints, components, ["fingerprint"], "left")
    return materialize(
        joined.withColumn("component", coalesce("component", "fingerprint"))
    )
