"""The vocabulary of observed category values, which determines the feature columns and their order."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanloom.errors import VocabularyError
from loanloom.operators.codes import common_code_type, count_codes
from loanloom.operators.columns import columns_except, numeric_columns
from loanloom.sources.scratch import create_small_dataframe

SIZE_LIMIT_SETTING = "spark.loanloom.vocabularyLimit"
# Well above the cardinality of binned attributes; the limit is meant to catch raw amount or identifier columns.
DEFAULT_SIZE_LIMIT = 1_000_000


class Term(NamedTuple):
    """An attribute-value pair and the number of loans it was observed in."""

    attribute: str
    code: int | str
    loan_rows: int

    @property
    def indicator(self) -> str:
        """The name of the term's one-hot column, also used as the prefix of its feature names."""
        return f"{self.attribute}_{self.code}"


@dataclass(frozen=True)
class Vocabulary:
    """The ordered terms for a set of attributes. A term's index is its slot in every encoded array.

    The size is checked against a limit during fitting, so the vocabulary is safe to embed in a query plan.
    """

    attributes: tuple[str, ...]
    text_attributes: tuple[str, ...]
    code_type: str
    terms: tuple[Term, ...]

    def __post_init__(self) -> None:
        # Spark column names are case-insensitive.
        name_counts = Counter(name.lower() for name in self.indicators)
        duplicate_names = [
            name for name in self.indicators if name_counts[name.lower()] > 1
        ]
        if duplicate_names:
            raise VocabularyError(
                f"category values give clashing feature names: {', '.join(duplicate_names)}"
            )

    def __len__(self) -> int:
        return len(self.terms)

    @property
    def indicators(self) -> list[str]:
        """The indicator column names in slot order."""
        return [term.indicator for term in self.terms]

    def column_order(self) -> list[int]:
        """Return the slots of terms with a non-zero loan count, sorted by attribute position and then by value."""
        positions = {name: position for position, name in enumerate(self.attributes)}

        def sort_key(slot: int) -> tuple:
            attribute, code, _ = self.terms[slot]
            is_numeric_string = (
                isinstance(code, str) and attribute not in self.text_attributes
            )
            return positions[attribute], float(code) if is_numeric_string else code

        return sorted(
            (slot for slot, term in enumerate(self.terms) if term.loan_rows),
            key=sort_key,
        )

    def extended(self, other: Vocabulary) -> Vocabulary:
        """Return a copy with the terms and counts of ``other`` merged in.

        Existing terms keep their slots, so stored arrays stay valid.
        """
        use_string_codes = "string" in (self.code_type, other.code_type)
        counts: Counter = Counter()
        for attribute, code, loan_rows in self.terms + other.terms:
            counts[attribute, str(code) if use_string_codes else code] += loan_rows
        return replace(
            self,
            attributes=tuple(dict.fromkeys(self.attributes + other.attributes)),
            text_attributes=tuple(
                dict.fromkeys(self.text_attributes + other.text_attributes)
            ),
            code_type="string" if use_string_codes else "bigint",
            terms=tuple(Term(*key, loan_rows) for key, loan_rows in counts.items()),
        )

    def reduced(self, removed: Mapping[int, int]) -> Vocabulary:
        """Return a copy with the given per-slot loan counts subtracted. Terms that reach zero keep their slots."""
        terms = (
            term._replace(loan_rows=term.loan_rows - removed.get(slot, 0))
            for slot, term in enumerate(self.terms)
        )
        return replace(self, terms=tuple(terms))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per term with ``attribute``, ``code``, ``indicator``, ``slot`` and ``loan_rows``."""
        rows = [
            (t.attribute, t.code, t.indicator, slot, t.loan_rows)
            for slot, t in enumerate(self.terms)
        ]
        schema = f"attribute string, code {self.code_type}, indicator string, slot int, loan_rows bigint"
        return create_small_dataframe(spark, rows, schema)

    def to_json(self) -> str:
        """Serialize the vocabulary to JSON for saving with a table or model."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Vocabulary:
        """Deserialize a vocabulary from the output of ``to_json``."""
        data = json.loads(text)
        return cls(
            attributes=tuple(data["attributes"]),
            text_attributes=tuple(data["text_attributes"]),
            code_type=data["code_type"],
            terms=tuple(Term(*term) for term in data["terms"]),
        )


def count_observed_codes(loans: DataFrame) -> DataFrame:
    """Count each non-null value in every column except ``id`` and ``rn``.

    Returns the columns ``attribute``, ``code`` and ``loan_rows``.
    """
    return count_codes(loans, columns_except(loans, ["id", "rn"])).filter(
        col("code").isNotNull()
    )


def fit_vocabulary(loans: DataFrame, size_limit: int | None = None) -> Vocabulary:
    """Build a vocabulary from ``count_observed_codes``, with no minimum frequency.

    Raises ``VocabularyError`` rather than dropping values if indicator names collide or the number of terms
    exceeds ``size_limit``, which defaults to the session's ``spark.loanloom.vocabularyLimit``.
    """
    if size_limit is None:
        size_limit = int(
            loans.sparkSession.conf.get(SIZE_LIMIT_SETTING, str(DEFAULT_SIZE_LIMIT))
        )
    terms = tuple(
        Term(*row)
        for row in count_observed_codes(loans).limit(size_limit + 1).collect()
    )
    if len(terms) > size_limit:
        top_attribute, _ = Counter(term.attribute for term in terms).most_common(1)[0]
        raise VocabularyError(
            f"more than {size_limit} category values, many of them in {top_attribute}: bin or drop that attribute, "
            f"raise size_limit or {SIZE_LIMIT_SETTING}, or use the long form of the features"
        )
    attributes = columns_except(loans, ["id", "rn"])
    numeric_names = set(numeric_columns(loans))
    text_attributes = tuple(name for name in attributes if name not in numeric_names)
    vocabulary = Vocabulary(
        tuple(attributes), text_attributes, common_code_type(loans, attributes), terms
    )
    return replace(
        vocabulary,
        terms=tuple(vocabulary.terms[slot] for slot in vocabulary.column_order()),
    )
