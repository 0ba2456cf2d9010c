"""Test that vectorized word hashing, counting and lookups are exact. All texts are synthetic."""

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from loanloom.llm import grams, key_sums, lm_scoring
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import create_df, get_physical_plan, collect_sorted_rows

EDGE_CASE_TEXTS = [(text or "").encode() for _, text in EDGE_CASE_ROWS]


def test_only_long_words_are_hashed_individually(monkeypatch):
    calls, original_digest = [], grams.xxh64_intdigest
    monkeypatch.setattr(
        grams,
        "xxh64_intdigest",
        lambda word, *args: calls.append(word) or original_digest(word, *args),
    )
    assert (
        len(grams.TokenBatch([generate_text(0, 500).encode(), b"x" * 33]).sequence)
        == 505
    )
    assert calls == [b"x" * 33]


def test_texts_are_not_exploded_into_one_row_per_word(spark, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_physical_plan(writer._df))
        or original_parquet(writer, path),
    )
    documents_df = create_documents_df(spark, [(1, "a a a a a b"), (2, "b c")])
    model = lm_scoring.fit_language_model(
        documents_df.filter("doc_id = 1"), lm_scoring.TreeSettings(max_depth=0)
    )
    scores_df = lm_scoring.score_texts(documents_df, model)
    assert collect_sorted_rows(scores_df.select("doc_id", "n_tokens", "n_known")) == [
        (1, 7, 7),
        (2, 3, 2),
    ]
    assert plans and not [
        plan for plan in plans if "explode(rare_words" in plan or "keys=[word" in plan
    ]


def test_word_keys_are_unique_and_position_independent():
    stems = [b"a" * length for length in range(1, 42)]
    variants = [
        stem[:i] + byte + stem[i + 1 :]
        for stem in stems
        for i in range(len(stem))
        for byte in (b"b", b"\0")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        b" ".join(stems + variants),
        b"\t\r".join(variants + stems).upper(),
    ]
    tokens = [
        word
        for text in texts
        for word in (grams.START.encode(), *text.lower().split(), grams.END.encode())
    ]
    batch = grams.TokenBatch(texts)
    assert batch.spelled().to_pylist() == [
        word for word in tokens if word != grams.START.encode()
    ]
    assert batch.sequence.tolist() == grams.word_keys(pa.array(tokens)).tolist()
    assert (
        len(set(zip(tokens, batch.sequence, strict=True)))
        == len(set(tokens))
        == len(set(batch.sequence))
    )


def test_word_counts_are_exact(spark):
    expected = Counter(
        word.decode() for text in EDGE_CASE_TEXTS for word in text.lower().split()
    )
    expected[grams.END] = len(EDGE_CASE_TEXTS)
    assert collect_sorted_rows(
        grams.count_words(create_documents_df(spark, EDGE_CASE_ROWS)).drop("key")
    ) == sorted(expected.items())


def test_sorts_keys_differing_only_in_low_bits():
    keys = np.array([3, -1, 2, 2**63 - 1, 3, -2, -(2**63), 0, 2])
    sorted_keys, indices = grams._sort_with_indices(keys)
    assert sorted_keys.tolist() == keys[indices].tolist() == sorted(keys.tolist())


@pytest.mark.parametrize(
    "known", [[], [0], [i * 4_096 - 1 for i in range(-20, 20)] + [0, 1]]
)
def test_key_index_resolves_slot_collisions(known):
    lookup_keys = [*known, 0, 2, 2**63 - 1]
    indices = lm_scoring.KeyIndex(np.array(known, np.int64)).places(
        np.array(lookup_keys)
    )
    assert indices.tolist() == [
        known.index(key) if key in known else lm_scoring.NOT_FOUND
        for key in lookup_keys
    ]


def test_word_lookup_rejects_hash_collision_with_common_word():
    common_vocab = SimpleNamespace(
        words=pa.table({"word": ["rain"]}),
        word_index=lm_scoring.KeyIndex(np.array([7])),
    )
    indices = lm_scoring._lookup_word_indices(
        pa.array([b"rain", b"snow", b"wind"]), np.array([7, 7, 8]), common_vocab
    )
    assert indices.tolist() == [0, lm_scoring.NOT_FOUND, lm_scoring.NOT_FOUND]


@pytest.mark.usefixtures("at_scale")
def test_sum_by_words_is_exact_across_buckets_with_hot_key(spark, monkeypatch):
    monkeypatch.setattr(key_sums, "ENTRIES_PER_BUCKET", 5)
    monkeypatch.setattr(key_sums, "KEY_BYTES_PER_GROUP", 400)
    rng = random.Random(0)
    lookup = {f"é{i}": i / 4 for i in range(0, 40, 2)}
    words_by_row = {
        row * 1_500: [f"é{rng.randrange(60)}" for _ in range(row)] + ["é4"] * row
        for row in range(30)
    }
    keys = grams.word_keys(pa.array(list(lookup))).tolist()
    lookup_df = create_df(
        spark,
        "word string, key long, score double",
        *zip(lookup, keys, lookup.values(), strict=True),
    )
    packed_df = create_df(
        spark,
        "row long, keys binary",
        *((row, " ".join(words).encode()) for row, words in words_by_row.items()),
    )
    expected = [
        (row, sum(lookup.get(word, 0) for word in words))
        for row, words in words_by_row.items()
        if words
    ]
    assert (
        collect_sorted_rows(key_sums.sum_by_words(packed_df, lookup_df, ["score"]))
        == expected
    )
