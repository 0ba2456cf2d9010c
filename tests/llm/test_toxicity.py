"""Tests for the block-max index against brute-force dot products, and toxicity scores against held-out labels."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm.block_max import BlockMaxIndex
from loanloom.llm.toxicity import score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    create_documents_df,
    generate_text,
)
from tests.support import create_df

# Nonsense words that stand in for toxic terms.
TOXIC_WORDS = ["blorf", "snarx", "grümp"]
LABEL_SCHEMA = "doc_id long, toxic int"
DENSE_VECTOR_STRATEGY = st.lists(st.integers(0, 3), min_size=6, max_size=6).map(
    np.array
)


def sparse(dense):
    return np.flatnonzero(dense), dense[dense > 0].astype(float)


def generate_document_text(doc_id):
    rng = random.Random(doc_id)
    return " ".join(
        [
            generate_text(doc_id, 40),
            *(rng.choices(TOXIC_WORDS, k=rng.randint(1, 6)) if doc_id % 4 == 0 else []),
        ]
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(DENSE_VECTOR_STRATEGY, max_size=30),
    DENSE_VECTOR_STRATEGY,
    st.integers(1, 5),
    st.integers(1, 6),
    st.none() | st.integers(0, 5),
)
def test_index_top_k_matches_brute_force(vectors, query, k, block_size, excluded_id):
    index = BlockMaxIndex([*map(sparse, vectors)], 6, block_size)
    dot_products = [
        (vector_id, vector @ query)
        for vector_id, vector in enumerate(vectors)
        if vector_id != excluded_id
    ]
    expected = sorted(
        (pair for pair in dot_products if pair[1] > 0), key=lambda pair: -pair[1]
    )[:k]
    assert (
        list(zip(*index.nearest(sparse(query), k, excluded_id), strict=True))
        == expected
    )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        [sparse(np.array(dense)) for dense in [[9, 1], [1, 9]] * 40], 2, block_size=40
    )
    scored_blocks = []
    original_score_block = index._score_block
    monkeypatch.setattr(
        index,
        "_score_block",
        lambda query, block: scored_blocks.append(block)
        or original_score_block(query, block),
    )
    index.nearest(sparse(np.array([0, 1])), 3)
    assert scored_blocks == [1]


def test_unlabeled_texts_are_classified_by_exact_nearest_neighbors(spark):
    rows = [
        *((doc_id, generate_document_text(doc_id)) for doc_id in range(400)),
        *EDGE_CASE_ROWS,
        (500, "¡GRÜMP!"),
        (None, generate_document_text(4)),
    ]
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)),
        (None, 1),
        (900, 0),
    )
    scored_rows = score_toxicity(create_documents_df(spark, rows), labels_df).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    toxic_by_id = {row.doc_id: row for row in scored_rows if row.predicted}
    assert set(toxic_by_id) == {*range(0, 400, 4), 500, None}
    assert all(row.score > 0.9 or 0 < row.score < 0.05 for row in scored_rows)
    assert toxic_by_id[None][1:] == toxic_by_id[4][1:]

    term_counts = [
        np.array([(text or "").lower().count(term) for term in TOXIC_WORDS])
        for _, text in rows
    ]
    idf = 1 + np.log((1 + len(rows)) / (1 + np.count_nonzero(term_counts, axis=0)))
    tfidf = [
        np.array([count and 1 + math.log(count) for count in counts]) * idf
        for counts in term_counts[:400:4]
    ]
    vectors = dict(
        zip(
            range(0, 400, 4),
            tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True),
            strict=True,
        )
    )
    for query_id, vector in vectors.items():
        similarities = sorted(
            (
                vector @ vectors[other_id]
                for other_id in range(0, 300, 4)
                if other_id != query_id
            ),
            reverse=True,
        )
        assert [
            vector @ vectors[neighbor.doc_id]
            for neighbor in toxic_by_id[query_id].evidence
        ] == pytest.approx(similarities[:3])
        assert [
            neighbor.similarity for neighbor in toxic_by_id[query_id].evidence
        ] == pytest.approx(similarities[:3])


def test_single_toxic_term_in_long_text_is_not_flagged(spark):
    def generate_noisy_text(doc_id):
        return (
            f"{generate_text(doc_id, 600)} {TOXIC_WORDS[doc_id % 3]}"
            if doc_id % 40 == 1
            else generate_document_text(doc_id)
        )

    documents_df = create_documents_df(
        spark, [(doc_id, generate_noisy_text(doc_id)) for doc_id in range(600)]
    )
    labels_df = create_df(
        spark, LABEL_SCHEMA, *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(400))
    )
    toxic_df = score_toxicity(documents_df, labels_df).filter("predicted = 1")
    assert {row.doc_id for row in toxic_df.collect()} == set(range(0, 600, 4))


def test_predicts_non_toxic_when_labels_are_empty(spark):
    assert_rows_equal(
        score_toxicity(
            create_documents_df(spark, [(1, "blorf")]), create_df(spark, LABEL_SCHEMA)
        ),
        [(1, 0.0, 0, [], [])],
    )
