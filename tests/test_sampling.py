"""Tests for samples, holdout splits and folds: exact sizes, uniformity and determinism."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanloom.operators import sampling
from loanloom.operators.labels import collect_class_counts, class_weight
from loanloom.queries import datasets
from loanloom.queries.shared_sql import CLIENT_LABELS_CTE
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_duckdb_sql,
    to_pandas,
)


def create_labelled_df(spark, num_repaid, num_defaults):
    flag_sql = f"tinyint(CASE WHEN id < {num_repaid} THEN 0 WHEN id < {num_repaid + num_defaults} THEN 1 END) AS flag"
    return spark.range(num_repaid + num_defaults + 3).selectExpr(
        "id", "id * 2 AS extra", flag_sql
    )


def assert_uniform_sample(sample_mask):
    """Assert that each id quartile of a class contributes about a quarter of its sampled rows."""
    sample_size = sample_mask.sum()
    for quartile in np.array_split(sample_mask, 4):
        assert abs(quartile.sum() - sample_size / 4) <= 1 + 2 * math.sqrt(sample_size)


@pytest.mark.parametrize(
    ("repaid", "defaults", "size", "expected"),
    [
        (90, 10, 25, {0: 22, 1: 2}),
        (90, 10, 5, {0: 4}),
        (71, 29, 100, {0: 71, 1: 29}),
        (0, 0, 5, {}),
    ],
)
def test_stratified_sample_meets_class_quotas_exactly(
    spark, repaid, defaults, size, expected
):
    sample_df = sampling.stratified_sample(
        create_labelled_df(spark, repaid, defaults), size
    )
    assert sample_df.columns == ["id", "extra", "flag"]
    assert collect_class_counts(sample_df) == expected


@pytest.mark.parametrize("ids", ["id DIV 7", "id % 2"])
def test_quotas_are_exact_with_duplicate_ids(spark, ids):
    df = create_labelled_df(spark, 9_000, 1_000).selectExpr(
        f"{ids} AS id", "extra", "flag"
    )
    sample_df = sampling.stratified_sample(df, 100)
    assert collect_class_counts(sample_df) == {0: 90, 1: 10}
    assert collect_sorted_rows(
        sampling.stratified_sample(df.repartition(3), 100)
    ) == collect_sorted_rows(sample_df)


@given(
    st.dictionaries(st.integers(0, 3), st.integers(1, 10**15), min_size=1),
    st.integers(0, 10**6),
)
def test_quota_rounding_loses_less_than_one_row_per_class(counts, size):
    quotas = sampling.compute_proportional_quotas(counts, size)
    assert all(0 <= quotas[label] <= counts[label] for label in counts)
    assert 0 <= min(size, sum(counts.values())) - sum(quotas.values()) < len(counts)


@pytest.mark.usefixtures("hot_keys")
def test_sample_is_uniform_and_depends_on_seed_not_partitioning(spark):
    df = create_labelled_df(spark, 40_000, 10_000)
    sampled_rows = collect_sorted_rows(sampling.stratified_sample(df, 2_000))
    assert len(sampled_rows) == 2_000
    assert_uniform_sample(np.isin(np.arange(40_000), [row[0] for row in sampled_rows]))
    assert (
        collect_sorted_rows(sampling.stratified_sample(df.repartition(3), 2_000))
        == sampled_rows
    )
    assert (
        collect_sorted_rows(sampling.stratified_sample(df, 2_000, seed=1))
        != sampled_rows
    )


@pytest.mark.usefixtures("hot_keys")
def test_fold_sizes_are_balanced_within_each_class(spark):
    df = create_labelled_df(spark, 203, 12).where("flag IS NOT NULL")
    folds_df = sampling.with_folds(df, 5)
    assert [
        row[2] for row in collect_sorted_rows(folds_df.groupBy("flag", "fold").count())
    ] == [41, 41, 41, 40, 40, 3, 3, 2, 2, 2]
    assert_same_rows(sampling.with_folds(df.repartition(3), 5), folds_df)


def test_class_weights_balance_the_classes(spark):
    df = create_labelled_df(spark, 90, 10).where("flag IS NOT NULL")
    assert collect_sorted_rows(
        df.select("flag", class_weight(collect_class_counts(df))).distinct()
    ) == [(0, 1.0), (1, 9.0)]


def test_sample_returns_all_labelled_rows_when_size_exceeds_input(spark, odd_dir):
    expected = run_duckdb_sql(
        odd_dir, "SELECT id, flag FROM application_facts WHERE flag IS NOT NULL"
    )
    assert_same_rows(datasets.stratified_sample(spark, odd_dir), expected)


def test_holdout_contains_one_fifth_of_labelled_clients(spark, medium_dir):
    split_df = datasets.holdout_split(spark, medium_dir)
    clients_sql = "SELECT id, flag, count(*) AS loan_rows FROM loan_history JOIN client_labels USING (id) GROUP BY ALL"
    assert_same_rows(
        split_df.drop("held_out"),
        run_duckdb_sql(medium_dir, f"WITH {CLIENT_LABELS_CTE} {clients_sql}"),
    )
    split_pdf = to_pandas(split_df).sort_values("id")
    for _, class_pdf in split_pdf.groupby("flag"):
        assert class_pdf.held_out.sum() == len(split_pdf) // 5 * len(class_pdf) // len(
            split_pdf
        )
        assert_uniform_sample(class_pdf.held_out.to_numpy())
