"""Test the BPE automaton against naive merging, and the codec against the tokenizers library."""

import random
import struct
import sys
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanloom.errors import VocabularyError
from loanloom.llm import bpe
from loanloom.llm.bpe_automaton import MIN_VECTORIZED_WORDS, compile_merges
from loanloom.llm.vocabularies import tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, assert_rows_equal, create_documents_df
from tests.support import create_df

BYTES = [bytes([byte]) for byte in range(256)]
FRAGMENTS = ["<|endoftext|>", "<|", *" \n\x1c\x85\u2003'slé1!", "re", "the"]


@pytest.fixture(scope="module")
def codec():
    return bpe.read_codec(tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_path("byte_bpe_50k.json")))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(0, 20)), max_size=14),
    st.text("ab", max_size=24),
)
def test_automaton_matches_sequential_merges(index_pairs, word):
    vocab = list(BYTES)
    candidate_ids = list(b"ab")
    merges = []
    for pair in index_pairs:
        left, right = (candidate_ids[index % len(candidate_ids)] for index in pair)
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            candidate_ids.append(len(vocab))
            vocab.append(vocab[left] + vocab[right])
    merged = word
    for left, right, merged_id in merges:
        merged = merged.replace(chr(left) + chr(right), chr(merged_id))
    automaton = compile_merges(vocab, merges)
    for batch_size in (2, MIN_VECTORIZED_WORDS):
        assert (
            automaton.encode(pa.array([word.encode()] * batch_size)).to_pylist()
            == [[*map(ord, merged)]] * batch_size
        )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
            "".join
        ),
        max_size=4,
    )
)
def test_encode_matches_library_on_arbitrary_texts(codec, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert codec.encode([text.encode() for text in texts]).to_pylist() == expected


def test_encode_matches_library_on_edge_case_fragment_combinations(codec, library):
    texts = ["".join(fragments) for fragments in product(FRAGMENTS, repeat=4)]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.encode([text.encode() for text in texts]).to_pylist() == expected


def test_encode_matches_library_on_skewed_word_lengths(codec, library):
    text = " ".join(
        "".join(random.Random(length).choices("acgt", k=length))
        for length in (*range(1, 200), 200_000)
    )
    assert codec.encode([text.encode()]).to_pylist() == [library.encode(text).ids]


def test_pre_tokenization_matches_library_on_all_characters(codec, library):
    text = "".join(
        chr(codepoint)
        for codepoint in range(sys.maxunicode + 1)
        if not 0xD800 <= codepoint < 0xE000
    )
    expected = [
        text[start:end].encode()
        for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert codec.split([text.encode()])[0].to_pylist() == expected


def test_edge_case_rows_round_trip(spark, codec, library):
    rows = [*EDGE_CASE_ROWS, (1, "a <|endoftext|> b<|endoftext|>")]
    encoded_df = bpe.encode(create_documents_df(spark, rows), codec)
    expected = [
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert_rows_equal(
        encoded_df.withColumn("text", bpe.decode("token_ids", codec)), expected
    )
    expected_packed = [
        (*row, struct.pack(f"<{len(row[1])}I", *row[1])) for row in expected
    ]
    assert_rows_equal(
        bpe.round_trip(create_documents_df(spark, rows), codec), expected_packed
    )


def test_decode_matches_library_on_invalid_ids(spark, codec, library):
    invalid_ids = library.encode("😀 x").ids[::2] + [10**6]
    df = create_df(spark, "ids array<int>", (invalid_ids,), (None,), ([None, -1, 64],))
    assert_rows_equal(
        df.select(bpe.decode("ids", codec)),
        [(library.decode(invalid_ids, False),), ("",), ("a",)],
    )


def test_unsupported_tokenizers_raise_vocabulary_error():
    with pytest.raises(VocabularyError, match="byte-level"):
        bpe.read_codec(tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(VocabularyError, match="earlier"):
        compile_merges([*BYTES, b"aab", b"aa"], [(257, 98, 256), (97, 97, 257)])
