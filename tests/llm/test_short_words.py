"""Tests that the language model avoids repeated or unnecessary expensive steps. All texts are synthetic."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanloom.llm import key_sums, lm_scoring
from loanloom.llm.grams import END, TokenBatch, word_keys
from loanloom.llm.key_index import KeyIndex
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import create_df, get_physical_plan, collect_sorted_rows, setting

EDGE_CASE_TEXTS = [(text or "").encode() for _, text in EDGE_CASE_ROWS]
SIMILAR_WORDS = (
    b"a a\0 \0 \0\0 A abcdefg abcdefg\0 abcdefgh ABCDEFGH abcdefghi "
    + "éééé ééééé é\xa0".encode()
)
PARQUET_DICTIONARY_KEY = "parquet.enable.dictionary"


def build_unigram_model(words, keys):
    """Build a unigram-only model that scores each given word as -1."""
    word_scores = pa.table({"word": words, "score": [-1.0] * len(words)})
    empty_keys = np.array([], np.int64)
    empty_tree = SimpleNamespace(
        may_have=lambda lookup_keys: np.zeros(len(lookup_keys), bool)
    )
    empty_ngrams = pa.table({"gain": np.array([]), "depth": empty_keys})
    return lm_scoring.BroadcastModelPart(
        word_scores, KeyIndex(keys), empty_ngrams, KeyIndex(empty_keys), empty_tree, 2
    )


@pytest.mark.parametrize(
    "texts", [[b""], [b"unabridged"], [SIMILAR_WORDS, *EDGE_CASE_TEXTS]]
)
def test_word_counts_are_exact_for_short_and_long_words(texts):
    words, counts = TokenBatch(texts).tally()
    expected = Counter(
        word for text in texts for word in (*text.lower().split(), END.encode())
    )
    assert sorted(zip(words.to_pylist(), counts.tolist(), strict=True)) == sorted(
        expected.items()
    )


def test_short_common_words_are_scored_without_copying_strings(monkeypatch):
    copied_words = []
    original_spelled = TokenBatch.spelled
    monkeypatch.setattr(
        TokenBatch,
        "spelled",
        lambda *args: copied_words.extend(original_spelled(*args).to_pylist())
        or original_spelled(*args),
    )
    words = pa.array(["rain", "downpour", "thunderstorm", END])
    result = lm_scoring._score_common_terms(
        build_unigram_model(words, word_keys(words)),
        [b"Rain downpour thunderstorm fog rain", b""],
    )
    assert [column.tolist() for column in result[:3]] == [[6, 1], [5, 1], [-5, -1]]
    assert sorted(copied_words) == [b"fog", b"thunderstorm"]


@pytest.mark.parametrize(
    "known, met", [("rain", "fog"), ("thunderstorm", "fog"), ("hailstorm", "snowstorm")]
)
def test_rare_word_is_not_treated_as_common_on_key_collision(known, met):
    model = build_unigram_model([known, END], word_keys(pa.array([met, END])))
    _, n_known, *_, rare_words, _ = lm_scoring._score_common_terms(
        model, [met.encode()]
    )
    assert (n_known.tolist(), rare_words.to_pylist()) == ([1], [met.encode()])


def test_sum_by_keys_does_not_pack_requests_for_size_estimation(spark, monkeypatch):
    plans = []
    original_materialize = key_sums.materialize
    monkeypatch.setattr(
        key_sums,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    key_lists_df = create_df(
        spark, "row long, keys binary", (1, np.array([4, 5, 4]).tobytes())
    )
    assert collect_sorted_rows(
        key_sums.sum_by_keys(
            key_lists_df, create_df(spark, "key long, gain double", (4, 1.5)), ["gain"]
        )
    ) == [(1, 3.0)]
    assert plans and not [plan for plan in plans if "owners" in plan]


def test_model_is_written_without_dictionary_encoding_and_session_conf_is_preserved(
    spark,
):
    documents_df = create_documents_df(spark, [(1, " ".join(map(str, range(500))))])
    settings = lm_scoring.TreeSettings(0)
    files = lm_scoring.fit_language_model(
        documents_df, settings
    ).unigrams.counts.inputFiles()
    row_groups = [
        group
        for file in files
        for group in pq.read_metadata(file).to_dict()["row_groups"]
    ]
    assert row_groups and not [
        column
        for group in row_groups
        for column in group["columns"]
        if column["has_dictionary_page"]
    ]
    assert spark.conf.get(PARQUET_DICTIONARY_KEY, None) is None
    with setting(spark, PARQUET_DICTIONARY_KEY, "true"):
        lm_scoring.fit_language_model(documents_df, settings)
        assert spark.conf.get(PARQUET_DICTIONARY_KEY) == "true"
