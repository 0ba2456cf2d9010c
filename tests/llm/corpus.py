"""Small test corpora. All texts are synthetic, including the garbled ones."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.support import create_df

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = (
    "an",
    "ber",
    "con",
    "de",
    "er",
    "for",
    "in",
    "ly",
    "ment",
    "or",
    "pre",
    "st",
    "the",
    "tion",
    "ver",
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "KEY_",
    "note",
    "salt",
    "words",
    "score",
    "blob",
    "label",
    "host",
    "column_0",
    "a.b",
)

Row = tuple[int | None, str | None]


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(word + "." if i % 9 == 8 else word for i, word in enumerate(words))


EDGE_CASE_ROWS: list[Row] = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "One"),
    (904, "ÉCOLE école İstanbul \N{KELVIN SIGN} no\xa0break\x85line\x1cend\x00nul"),
    (905, "漢字とかな 😀😀 Привет, мир! it's  two   spaces \n\n then\ttabs\t\tend "),
    (906, generate_text(906, 20_000)),
    (907, "x" * 30_000),
    (908, generate_text(908)),
    (908, generate_text(908)),
    (908, generate_text(909)),
    (None, generate_text(910)),
    (None, None),
    (-(2**63), generate_text(911)),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a documents DataFrame with null ``lang`` and ``source``, plus columns that test for name collisions."""
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "source": lit(None).cast("string"),
        "n_chars": length("text"),
    }
    df = (
        create_df(spark, "doc_id bigint, text string", *rows)
        .repartition(3)
        .withColumns(metadata_columns)
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order but counting duplicates."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    assert Counter(map(to_hashable, actual.collect())) == Counter(
        map(to_hashable, expected)
    )
