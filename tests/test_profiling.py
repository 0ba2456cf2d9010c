"""Tests for type downcasting boundaries and the accuracy of approximate statistics."""

from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from loanloom.queries import datasets
from tests.support import create_df, collect_sorted_rows, to_pandas

# Each case is (two values of a double column, expected type class, expected storage type).
TYPE_BOUNDARY_CASES = [
    ((0, 200), "uint8", "smallint"),
    ((9, 300), "uint16", "smallint"),
    ((0, 65536), "uint32", "int"),
    ((0, 2**32 - 1), "uint32", "bigint"),
    ((-128, 127), "int8", "tinyint"),
    ((-200, 5), "int16", "smallint"),
    ((-32768, 0), "int32", "smallint"),
    ((0.00001, 1), "float32", "float"),
    ((0, 2**32), "none", "double"),
    ((1, inf), "none", "double"),
    ((nan, None), "none", "double"),
]


@pytest.fixture(scope="module")
def boundaries(spark):
    schema = ", ".join(f"c{i:02} double" for i in range(len(TYPE_BOUNDARY_CASES)))
    return create_df(
        spark, schema, *zip(*(values for values, _, _ in TYPE_BOUNDARY_CASES))
    )


def test_approx_distinct_count_is_exact_for_low_cardinality(spark, odd_dir):
    expected = [
        (table_name, column, int(series.count()), series.nunique())
        for table_name in ("loan_history", "application_facts")
        for column, series in pd.read_parquet(f"{odd_dir}/{table_name}.parquet").items()
    ]
    assert collect_sorted_rows(
        datasets.approx_distinct_values(spark, odd_dir)
    ) == sorted(expected)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_bin_borders_are_observed_values_near_target_quantiles(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    borders_pdf = to_pandas(
        datasets.approx_feature_borders(spark, data_dir)
    ).sort_values("border_no")
    for column, series in (
        pd.read_parquet(f"{data_dir}/application_facts.parquet")
        .drop(columns=["id", "flag"])
        .items()
    ):
        values = series[np.isfinite(series)].to_numpy()
        column_borders = borders_pdf[borders_pdf.column_name == column]
        assert list(column_borders.border_no) == (
            list(range(1, 32)) if len(values) else []
        )
        assert (
            column_borders.border.is_monotonic_increasing
            and column_borders.border.isin(values).all()
        )
        assert (column_borders.finite_cells == len(values)).all()
        for border_no, border in zip(column_borders.border_no, column_borders.border):
            assert (
                (values < border).mean() - 0.005
                <= border_no / 32
                <= (values <= border).mean() + 0.005
            )
