"""Test benchmark contamination detection against a brute-force sliding window search."""

import math
import re

import pytest

from loanloom.llm import decontamination
from loanloom.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    create_documents_df,
    generate_text,
)
from tests.support import create_df

LONG_BENCHMARK_ITEM = " ".join(f"w{i}" for i in range(100))
BENCHMARK_ITEMS = [
    (10, LONG_BENCHMARK_ITEM),
    (9, " ".join(LONG_BENCHMARK_ITEM.split()[5:18])),
    (9, "Paris, école"),
    (2, "lonely"),
    (3, "ha " * 14),
    (None, "an item without any id"),
    (4, None),
    (5, "?!"),
]


def get_benchmark_excerpt(start, end):
    return " ".join(LONG_BENCHMARK_ITEM.split()[start:end])


ROWS = [
    (1, f"{generate_text(1, 247)} {get_benchmark_excerpt(40, 53)}"),
    (2, f"{generate_text(2, 248)} {get_benchmark_excerpt(40, 53)}"),
    (3, f"{get_benchmark_excerpt(0, 12)} stop {get_benchmark_excerpt(12, 24)}"),
    (
        4,
        f"{get_benchmark_excerpt(0, 100).upper().replace(' ', '_')} and {get_benchmark_excerpt(3, 20)} {get_benchmark_excerpt(60, 73)}",
    ),
    (5, "PARIS école, paris ÉCOLE. Lonely"),
    (6, "ha " * 90),
    (7, get_benchmark_excerpt(20, 40).replace("w30", "other")),
    (None, "An item without any ID."),
    *[(8, get_benchmark_excerpt(50, 70))] * 30,
]


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_expected_contamination(text, containment):
    words, hits, item_ids = split(text), set(), set()
    for item_id, item in ((item_id, split(item)) for item_id, item in BENCHMARK_ITEMS):
        for window in (
            [item[pos : pos + 13] for pos in range(max(1, len(item) - 12))]
            if set(item) & set(words)
            else []
        ):
            ngram_size = min(3, len(window))
            offsets = range(len(window) - ngram_size + 1)
            for pos in range(len(words) - len(window) + 1):
                num_matches = sum(
                    words[pos + i : pos + i + ngram_size] == window[i : i + ngram_size]
                    for i in offsets
                )
                if num_matches >= math.ceil(containment * len(offsets)):
                    hits.update(range(pos, pos + len(window)))
                    item_ids.add(item_id)
    spans = zip(
        sorted(pos for pos in hits if pos - 1 not in hits),
        sorted(pos + 1 for pos in hits if pos + 1 not in hits),
    )
    return (
        len(words),
        len(hits),
        sorted(item_ids - {None}),
        list(spans),
        bool(hits) and 20 * len(hits) >= len(words),
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_df(spark, "item_id long, text string", *BENCHMARK_ITEMS).selectExpr(
        "*", "1 AS words"
    )


@pytest.mark.parametrize("containment", [1.0, 0.7])
@pytest.mark.usefixtures("at_scale")
def test_contamination_matches_brute_force_search(spark, benchmark, containment):
    rows = [*EDGE_CASE_ROWS, *ROWS]
    result_df = find_contamination(
        create_documents_df(spark, rows),
        benchmark,
        ContaminationRule(containment=containment),
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, *compute_expected_contamination(text, containment))
            for doc_id, text in rows
        ],
    )


def test_join_removes_false_positives_from_saturated_bitmap(
    spark, benchmark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_ADDRESS_BITS", 6)
    documents_df = create_documents_df(spark, [*EDGE_CASE_ROWS, *ROWS])
    clean_df = drop_contaminated(documents_df, benchmark)
    assert clean_df.dtypes == documents_df.dtypes
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [*EDGE_CASE_ROWS, *(row for row in ROWS if row[0] in (2, 3, 7))],
    )


def test_empty_benchmark_drops_no_documents(spark, benchmark):
    assert_rows_equal(
        drop_contaminated(create_documents_df(spark, ROWS), benchmark.limit(0)).select(
            "doc_id", "text"
        ),
        ROWS,
    )
