"""Tests for WordPiece token counts against a greedy reference implementation and the tokenizers library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from loanloom.errors import VocabularyError
from loanloom.llm.token_counts import UNKNOWN, LongestMatchAutomaton, count_tokens
from loanloom.llm.vocabularies import WordPieces, read_word_pieces, tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, assert_rows_equal, create_documents_df
from tests.support import get_physical_plan

MAX_PIECE_LENGTH = 130
PIECE_STRATEGY = st.text("abé", min_size=1, max_size=4)


def count_tokens_greedy(word: bytes, vocab: WordPieces) -> int:
    count, start = 0, 0
    while start < len(word):
        allowed_pieces = vocab.continuing if count else vocab.initial
        ends = range(min(len(word), start + MAX_PIECE_LENGTH), start - 1, -1)
        start = next((end for end in ends if word[start:end] in allowed_pieces), None)
        if start is None:
            return UNKNOWN
        count += 1
    return count


@settings(max_examples=300, deadline=None)
@given(
    st.sets(PIECE_STRATEGY),
    st.sets(PIECE_STRATEGY),
    st.text("abé", min_size=1, max_size=12),
)
def test_automaton_count_matches_wordpiece_tokenizer(
    initial_pieces, continuation_pieces, word
):
    tokens = [
        "[UNK]",
        *initial_pieces,
        *(f"##{piece}" for piece in continuation_pieces),
    ]
    reference_tokens = WordPiece(
        {token: token_id for token_id, token in enumerate(tokens)}, unk_token="[UNK]"
    ).tokenize(word)
    expected = UNKNOWN if reference_tokens[0].id == 0 else len(reference_tokens)
    assert (
        LongestMatchAutomaton(WordPieces.from_marked(tokens)).count(word.encode())
        == expected
    )


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_edge_case_counts_match_reference_with_public_vocabulary(spark, name):
    vocab = read_word_pieces(tokenizer_path(name))
    counts_df = count_tokens(create_documents_df(spark, EDGE_CASE_ROWS), vocab)
    doc_words = [
        (doc_id, (text or "").encode().split()) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        counts_df,
        [
            (
                doc_id,
                len(words),
                sum(count_tokens_greedy(word, vocab) for word in words),
                0,
            )
            for doc_id, words in doc_words
        ],
    )


def test_out_of_vocabulary_word_counts_as_one_unknown_token(spark, tmp_path):
    tokens = ["[UNK]", "un", "##aff", "##able"]
    (tmp_path / "vocab.txt").write_text("\n".join(tokens))
    Tokenizer(
        WordPiece({token: token_id for token_id, token in enumerate(tokens)})
    ).save(str(tmp_path / "vocab.json"))
    vocab = read_word_pieces(tmp_path / "vocab.txt")
    assert read_word_pieces(tmp_path / "vocab.json") == vocab
    counts_df = count_tokens(
        spark.sql("SELECT 1 AS doc_id, 'unaffable unaffordable un' AS text"), vocab
    )
    assert_rows_equal(counts_df, [(1, 3, 5, 1)])
    assert "Exchange" not in get_physical_plan(counts_df)


def test_rejects_vocabulary_without_word_start_markers():
    with pytest.raises(VocabularyError, match="start a word"):
        read_word_pieces(tokenizer_path("word_bpe_49k.json"))
