"""Tests for the array helpers shared by all operators."""

from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, repeat

from loanloom.llm.tasks import CHUNK_BYTES, map_texts
from loanloom.llm.words import Words
from tests.llm.corpus import assert_rows_equal


@given(
    st.lists(st.text("ab é\n\x0b\x1c", max_size=30), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_words_and_repeated_ngrams_do_not_cross_text_boundaries(texts, ngram_size):
    words_per_text = [text.encode().split() for text in texts]
    words = Words(text.encode() for text in texts)
    assert [
        word.encode() for word in words.distinct.take(words.codes).to_pylist()
    ] == sum(words_per_text, [])
    assert list(words.counts) == list(map(len, words_per_text))
    for text_words, repeated_count in zip(
        words_per_text, words.repeated_words(ngram_size), strict=True
    ):
        ngrams = [
            tuple(text_words[start : start + ngram_size])
            for start in range(len(text_words) - ngram_size + 1)
        ]
        ngram_counts = Counter(ngrams)
        assert repeated_count == len(
            {
                start + i
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for i in range(ngram_size)
            }
        )


def test_map_texts_limits_chunk_size_without_splitting_texts(spark):
    text_size = CHUNK_BYTES // 2
    df = spark.range(0, 5, 1, 1).select("id", repeat(lit("a"), text_size).alias("text"))
    sizes_df = map_texts(
        df,
        lambda texts: ([*map(len, texts)], [len(texts)] * len(texts)),
        "a int, b int",
        ["id"],
    )
    assert_rows_equal(
        sizes_df,
        [
            (0, text_size, 2),
            (1, text_size, 2),
            (2, text_size, 2),
            (3, text_size, 2),
            (4, text_size, 1),
        ],
    )


def test_map_texts_replaces_invalid_utf8(spark):
    df = spark.sql("SELECT string(X'61FF62') AS text")
    assert_rows_equal(map_texts(df, lambda texts: [texts], "text string"), [("a�b",)])
