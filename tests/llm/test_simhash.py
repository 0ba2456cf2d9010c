"""Tests for SimHash fingerprints, edges and connected components against a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from xxhash import xxh64_intdigest

from loanloom.llm.components import connected_components
from loanloom.llm.hamming_balls import link_fingerprints
from loanloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from loanloom.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD,
    assert_rows_equal,
    create_documents_df,
    generate_text,
)
from tests.support import create_df

NEAR_DUPLICATE_ROWS = [
    (doc_id, f"{generate_text(doc_id % 3, 1_500)} ending {doc_id}")
    for doc_id in range(12)
]
DUPLICATE_ROWS = [
    (doc_id, generate_text(50).upper() if doc_id % 2 else generate_text(50))
    for doc_id in range(50, 80)
]


def compute_reference_simhash(text):
    words = WORD.findall((text or "").encode().lower().decode())
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.mark.usefixtures("at_scale")
def test_near_duplicate_groups_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *NEAR_DUPLICATE_ROWS,
        *DUPLICATE_ROWS,
        (99, "two shingles tie on bits"),
    ]
    doc_fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text in rows
    ]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )
    assert max(map(len, components.values())) > 1
    expected = []
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint]
        ]
        expected.append(
            (
                doc_id,
                f"{fingerprint:016x}",
                min(set(member_ids) - {None}, default=None),
                len(member_ids),
            )
        )
    assert_rows_equal(
        find_near_duplicate_groups(create_documents_df(spark, rows)), expected
    )


@pytest.mark.parametrize(
    ("radius", "route_limit"), [(0, 10**6), (3, 10**6), (4, 10**6), (4, 6_000)]
)
def test_links_are_exact_at_radius_boundary_even_with_split_buckets(
    spark, radius, route_limit
):
    rng, fingerprints = random.Random(radius), set()
    for _ in range(30):
        fingerprint = rng.getrandbits(64)
        for distance in (4, 5, 3, 1, 4, 2):
            fingerprint ^= sum(1 << bit for bit in rng.sample(range(64), distance))
            fingerprints.add(fingerprint - 2**63)
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(20, 63), 3)) for _ in range(60)
    }
    fingerprints_df = materialize(
        create_df(spark, "fingerprint long", *zip(fingerprints))
    )
    edges = link_fingerprints(fingerprints_df, radius, route_limit).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = (
        [(node, node + 1) for node in range(40)]
        + [(-1, node) for node in range(100, 400)]
        + [(7, 7)]
    )
    components_df = connected_components(
        create_df(spark, "left long, right long", *edges)
    )
    assert_rows_equal(
        components_df.groupBy("component")
        .agg(F.min("node"), count("*"))
        .drop("component"),
        [(0, 41), (-1, 301)],
    )


@pytest.mark.parametrize("routes", ["spark", "at_scale"])
def test_deduplication_keeps_one_row_per_group(spark, request, routes):
    request.getfixturevalue(routes)
    documents_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, *DUPLICATE_ROWS, (None, generate_text(50))]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected_ids = [50, 900, 903, 904, 905, 906, 907, 908, 908, None, -(2**63)]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        expected_ids
    )
