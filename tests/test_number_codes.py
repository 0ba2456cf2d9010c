"""Tests that floating-point category codes are handled without casting every value to a string."""

import math

from loanloom.operators.codes import count_codes
from loanloom.operators.encoding import packed_indicators_sql, one_hot_encode_sparse
from loanloom.operators.vocabulary import fit_vocabulary
from tests.support import create_df, collect_sorted_rows

SCHEMA = "id long, rn long, rate double"


def test_mixed_type_codes_are_counted_by_string_representation(spark):
    rows = [
        (3.0, 0.1, 2**62 + 1, "a"),
        (-0.0, 2.0, 3, "a"),
        (0.0, None, 3, "3.0"),
        (math.inf, 2.0, 3, "a"),
    ]
    df = create_df(spark, "d double, f float, n long, t string", *rows)
    assert collect_sorted_rows(count_codes(df, df.columns)) == [
        *[
            ("d", "0", 2),
            ("d", "3", 1),
            ("d", "Infinity", 1),
            ("f", None, 1),
            ("f", "0.1", 1),
            ("f", "2", 2),
        ],
        *[("n", "3", 3), ("n", str(2**62 + 1), 1), ("t", "3.0", 1), ("t", "a", 3)],
    ]


def test_integer_valued_doubles_are_matched_without_string_cast(spark):
    vocabulary = fit_vocabulary(create_df(spark, SCHEMA, (1, 1, 3.0), (1, 2, 4.0)))
    loans_df = create_df(
        spark,
        SCHEMA,
        *(
            (1, rn, rate)
            for rn, rate in enumerate([4.0, 3.0, 3.5, math.inf, 1e30, None])
        )
    )
    assert "string" not in packed_indicators_sql(loans_df, vocabulary)
    assert [
        indices
        for *_, indices in collect_sorted_rows(
            one_hot_encode_sparse(loans_df, vocabulary)
        )
    ] == [[1], [0], *[[None]] * 4]
