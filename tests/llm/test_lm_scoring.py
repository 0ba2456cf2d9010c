"""Test the suffix tree language model against a reference model that stores full distributions."""

import math
import random
from collections import Counter
from functools import cache

import pytest

from loanloom.llm.lm_scoring import TreeSettings, fit_language_model, score_texts
from loanloom.llm.sieve import FILTER_SIZE_CONF_KEY
from tests.llm.corpus import EDGE_CASE_ROWS, WORD, create_documents_df, generate_text
from tests.support import setting

SETTINGS = TreeSettings()
START, END, UNSEEN = " ", "\n", "\t"
PHRASES = [
    "the red fox runs",
    "a red fox sleeps",
    "the old owl",
    "rain",
    "wind",
    "snow falls",
]


def phrased(seed):
    rng = random.Random(seed)
    return " ".join(
        rng.choice([*PHRASES, f"rare{rng.randrange(300)}"]) for _ in range(20)
    )


def tokenize(text):
    return [*WORD.findall((text or "").encode().lower().decode()), END]


def build_reference_model(texts):
    """Return a function mapping a context to its next-token distribution, along with the n-gram counts."""
    ngram_counts = Counter()
    for tokens in ([START, *tokenize(text)] for text in texts):
        ngram_counts.update(
            tuple(tokens[i : i + n])
            for n in range(1, 5)
            for i in range(len(tokens) - n + 1)
        )
    vocab = [
        ngram[0] for ngram in ngram_counts if len(ngram) == 1 and ngram != (START,)
    ] + [UNSEEN]

    @cache
    def get_probs(context):
        if not context:
            total = sum(ngram_counts[word,] + 0.1 for word in vocab)
            return {word: (ngram_counts[word,] + 0.1) / total for word in vocab}
        parent_probs = get_probs(context[1:])
        weight = SETTINGS.smoothing
        frequent_words = [
            word for word in vocab if ngram_counts[*context, word] >= SETTINGS.min_count
        ]
        probs = {
            word: (ngram_counts[*context, word] + weight * parent_probs[word])
            / (ngram_counts[context] + weight)
            for word in frequent_words
        }
        backoff_weight = (1 - sum(probs.values())) / (
            1 - sum(parent_probs[word] for word in frequent_words)
        )
        probs = {
            word: probs.get(word, backoff_weight * parent_probs[word]) for word in vocab
        }
        kl_divergence = sum(
            prob * math.log(prob / parent_probs[word]) for word, prob in probs.items()
        )
        return (
            probs
            if ngram_counts[context] * kl_divergence
            > SETTINGS.min_divergence * len(frequent_words)
            else parent_probs
        )

    return get_probs, ngram_counts


@pytest.mark.usefixtures("at_scale")
def test_scores_match_reference_model(spark):
    train_rows = [
        *((doc_id, phrased(doc_id)) for doc_id in range(100)),
        (None, None),
        (0, phrased(0)),
    ]
    eval_rows = [
        *EDGE_CASE_ROWS,
        (1, phrased(1_000).upper()),
        (2, "the red fox runs"),
        (3, "the red fox sleeps"),
    ]
    actual = score_texts(
        create_documents_df(spark, eval_rows),
        fit_language_model(create_documents_df(spark, train_rows)),
    ).collect()

    get_probs, ngram_counts = build_reference_model(text for _, text in train_rows)
    assert sum(get_probs(("the", "red", "fox")).values()) == pytest.approx(1)
    expected = []
    for doc_id, text in eval_rows:
        tokens = [
            START,
            *(token if ngram_counts[token,] else UNSEEN for token in tokenize(text)),
        ]
        base_score = sum(math.log10(get_probs(())[token]) for token in tokens[1:])
        score = sum(
            math.log10(get_probs(tuple(tokens[max(0, i - 3) : i]))[tokens[i]])
            for i in range(1, len(tokens))
        )
        expected.append(
            (
                doc_id,
                len(tokens) - 1,
                len(tokens) - 1 - tokens.count(UNSEEN),
                base_score,
                score,
            )
        )

    def sort_rows(rows):
        return sorted((row[:5] for row in rows), key=lambda row: (str(row[0]), row[3]))

    assert sort_rows(actual) == [pytest.approx(row) for row in sort_rows(expected)]
    by_id = {row.doc_id: row for row in actual}
    assert by_id[1].score > 0.6 * by_id[1].base_score and by_id[1].mean_depth > 1
    assert by_id[2].score > by_id[3].score + 1


@pytest.mark.usefixtures("at_scale")
def test_ngrams_below_broadcast_threshold_retain_context(spark):
    passage = "quiet herons wade upstream"
    train_texts = [
        *map(phrased, range(100)),
        *[passage, generate_text(0, 3_000)] * SETTINGS.min_count,
    ]
    eval_texts = [
        passage,
        "quiet herons wade rain",
        phrased(1_000),
        generate_text(0, 40),
        generate_text(1, 40),
        "",
    ]
    # Use the minimum filter size to force false positives for keys that are not in the tree.
    with setting(spark, FILTER_SIZE_CONF_KEY, 1):
        model = fit_language_model(
            create_documents_df(spark, enumerate(train_texts)),
            TreeSettings(min_share=0.01),
        )
    actual = (
        score_texts(create_documents_df(spark, enumerate(eval_texts)), model)
        .orderBy("doc_id")
        .collect()
    )

    get_probs, ngram_counts = build_reference_model(train_texts)

    def get_depth(context):
        return (
            get_depth(context[1:])
            if context and get_probs(context) is get_probs(context[1:])
            else len(context)
        )

    for row, text in zip(actual, eval_texts, strict=True):
        tokens = [
            START,
            *(token if ngram_counts[token,] else UNSEEN for token in tokenize(text)),
        ]
        contexts = [tuple(tokens[max(0, i - 3) : i]) for i in range(1, len(tokens))]
        score = sum(
            math.log10(get_probs(context)[token])
            for context, token in zip(contexts, tokens[1:], strict=True)
        )
        assert (row.score, row.mean_depth) == pytest.approx(
            (score, sum(map(get_depth, contexts)) / len(contexts))
        )
    assert actual[0].mean_depth >= 1 and actual[0].score > actual[0].base_score + 5


def test_empty_training_set_yields_zero_scores(spark):
    model = fit_language_model(create_documents_df(spark, []))
    assert score_texts(create_documents_df(spark, [(1, "a b")]), model).first()[:5] == (
        1,
        3,
        0,
        0.0,
        0.0,
    )
