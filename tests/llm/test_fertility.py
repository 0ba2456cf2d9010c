"""Test the quality rules against reference counts, and their threshold bands on synthetic junk."""

import math
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from loanloom.llm.fertility import apply_quality_rules
from loanloom.llm.queries import FERTILITY_VOCABULARIES
from loanloom.llm.vocabularies import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD,
    assert_rows_equal,
    create_documents_df,
    generate_text,
)
from tests.support import create_df

GEORGIAN_TRANSLATION = {ord("a") + offset: 0x10D0 + offset for offset in range(26)}
ACCENT_TRANSLATION = str.maketrans("aeiou", "ąęįőų")


@pytest.fixture(scope="module")
def vocabularies():
    return [tokenizer_path(name) for name in FERTILITY_VOCABULARIES]


def compute_expected_base_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_base_rules_and_metrics_on_edge_case_rows(spark, vocabularies):
    boundary_text = (
        f"{generate_text(1, 15)} {' '.join(map(str, range(70)))} {generate_text(1, 15)}"
    )
    repeated_lines = "a <b>\n \n \na <b>\na <b>\r\n" * 4
    rows = [
        *EDGE_CASE_ROWS,
        (1, boundary_text),
        (2, repeated_lines),
        (3, generate_text(3, 19)),
        (4, generate_text(4, 20)),
    ]
    result_df = apply_quality_rules(create_documents_df(spark, rows), vocabularies)
    expected_counts = [
        (doc_id, *compute_expected_base_counts(text or "")) for doc_id, text in rows
    ]
    assert compute_expected_base_counts(boundary_text)[-2:] == (30, False)
    assert_rows_equal(
        result_df.select(result_df.columns[:8]),
        [(*row, not row[-1]) for row in expected_counts],
    )

    tokenizer = SentencePieceProcessor(model_file=str(vocabularies[0]))
    row = result_df.filter("doc_id = 905").first()
    tokens = sum(tokenizer.encode(WORD.findall(dict(rows)[905])), [])
    entropy = -sum(
        count / len(tokens) * math.log2(count / len(tokens))
        for count in Counter(tokens).values()
    )
    expected = (
        row.word_chars / len(tokens),
        sum(map(tokenizer.is_byte, tokens)) / len(tokens),
        entropy,
    )
    assert (
        row.chars_per_token[0],
        row.fallback_share[0],
        row.token_entropy[0],
    ) == pytest.approx(expected)


@pytest.mark.usefixtures("at_scale")
def test_bands_are_computed_per_language_and_script(spark, vocabularies):
    rng = random.Random(0)
    clean_rows = [(doc_id, generate_text(doc_id), "en") for doc_id in range(60)]
    clean_rows += [
        (doc_id, generate_text(doc_id).translate(ACCENT_TRANSLATION), "xx")
        for doc_id in range(100, 125)
    ]
    clean_rows += [
        (doc_id, generate_text(doc_id).translate(GEORGIAN_TRANSLATION), None)
        for doc_id in range(200, 225)
    ]
    # Synthetic junk: a mislabelled language, low token diversity, and noise in a language too rare for its own band.
    junk_rows = [
        (300, generate_text(300).translate(ACCENT_TRANSLATION), "en"),
        (301, " ".join(rng.choices(["the", "for", "and", "con"], k=220)), "en"),
        (302, " ".join("".join(rng.choices("qxꝛꞵ", k=5)) for _ in range(120)), "rare"),
    ]
    result_df = apply_quality_rules(
        create_df(
            spark, "doc_id long, text string, lang string", *clean_rows, *junk_rows
        ),
        vocabularies,
    )
    rejected = {
        row.doc_id: row.out_of_band for row in result_df.filter("NOT kept").collect()
    }
    assert set(rejected) == {300, 301, 302}
    assert (
        "chars_per_token" in rejected[300]
        and "token_entropy" in rejected[301]
        and "fallback_share" in rejected[302]
    )
    assert_rows_equal(
        result_df.groupBy("script").count(), [("Latin", 88), ("Georgian", 25)]
    )


def generate_noisy_text(seed, num_words):
    # Synthetic junk: append random symbols to every word.
    rng = random.Random(seed)
    return " ".join(
        word + "".join(rng.choices("*$%#", k=3))
        for word in generate_text(seed, num_words).split()
    )


@pytest.mark.usefixtures("at_scale")
def test_rare_length_falls_back_to_nearest_band_in_same_language(spark, vocabularies):
    rows = [(doc_id, generate_text(doc_id), "en") for doc_id in range(90)]
    rows += [
        (doc_id, generate_text(doc_id).translate(ACCENT_TRANSLATION), "xx")
        for doc_id in range(100, 125)
    ]
    rows += [
        (200, generate_text(200, 5_000), "en"),
        (201, generate_text(201, 5_000).translate(ACCENT_TRANSLATION), "xx"),
    ]
    rows += [
        (202, generate_text(202, 30), "en"),
        (300, generate_noisy_text(300, 5_000), "en"),
        (301, generate_noisy_text(301, 5_000), "rare"),
    ]
    result_df = apply_quality_rules(
        create_df(spark, "doc_id long, text string, lang string", *rows), vocabularies
    )
    rejected_df = result_df.filter("NOT kept").select(
        "doc_id", "base_failed", "out_of_band"
    )
    assert_rows_equal(
        rejected_df,
        [
            (doc_id, False, ["chars_per_token", "token_entropy"])
            for doc_id in (300, 301)
        ],
    )


def test_sparse_length_buckets_fall_back_to_script_then_corpus(spark, vocabularies):
    rows = [
        (doc_id, generate_text(doc_id, 60 << doc_id % 3)) for doc_id in range(90, 135)
    ]
    # Synthetic junk: one row in the corpus's script and one in a script that no other document uses.
    rows += [
        (300, generate_noisy_text(300, 120)),
        (301, generate_noisy_text(301, 120).translate(GEORGIAN_TRANSLATION)),
    ]
    result_df = apply_quality_rules(create_documents_df(spark, rows), vocabularies)
    assert_rows_equal(
        result_df.filter("NOT kept").select("doc_id", "base_failed"),
        [(300, False), (301, False)],
    )
