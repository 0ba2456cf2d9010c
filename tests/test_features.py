"""Tests for feature generation: hand-computed values, invariants and physical plans."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from loanloom.errors import SchemaError
from loanloom.layout import STANDARD_LAYOUT, HistoryLayout
from loanloom.operators.features import (
    build_client_features,
    feature_array_expr,
    feature_names,
    build_wide_features,
)
from loanloom.operators.history import scale_by_weight, compute_weighted_means
from loanloom.operators.totals import merge_totals, compute_client_totals
from loanloom.operators.vocabulary import fit_vocabulary
from loanloom.session import SESSION_DEFAULTS
from loanloom.sources.deliveries import read_shards
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    to_pandas,
)

LAYOUT = HistoryLayout(flags=("is_zero_loans5",), dropped=())
SCHEMA = "id bigint, rn bigint, is_zero_loans5 bigint, enc_paym_0 bigint, enc_paym_1 bigint, enc_paym_2 bigint"
LOANS = [
    (1, 1, 1, 0, 0, 0),
    (1, 2, 1, 0, 1, 2),
    (1, 3, 0, 3, 0, 0),
    (2, 1, 1, 0, 1, 2),
    (3, 2, 0, 0, None, 2),
    (3, 4, 1, 3, None, None),
]
# Hand-computed features for clients 1, 2 and 3, in output column order.
EXPECTED_FEATURES = {
    "count_of_loans": (3, 1, 4),
    "is_zero_loans5_0_x": (1 / 2, 1, 2 / 3),
    "is_zero_loans5_1_x": (1 / 2, 0, 1 / 3),
    "enc_paym_0_0_x": (1 / 2, 1, 1 / 3),
    "enc_paym_0_3_x": (1 / 2, 0, 2 / 3),
    "enc_paym_1_0_x": (2 / 3, 0, 0),
    "enc_paym_1_1_x": (1 / 3, 1, 0),
    "enc_paym_2_0_x": (2 / 3, 0, 0),
    "enc_paym_2_2_x": (1 / 3, 1, 1 / 3),
    "weight": (7 / 9, 1, 5 / 6),
    "is_zero_loans5_0_y": (2, 1, 1),
    "is_zero_loans5_1_y": (1, 0, 1),
    "enc_paym_0_0_y": (2, 1, 1),
    "enc_paym_0_3_y": (1, 0, 1),
    "enc_paym_1_0_y": (2, 0, 0),
    "enc_paym_1_1_y": (1, 1, 0),
    "enc_paym_2_0_y": (2, 0, 0),
    "enc_paym_2_2_y": (1, 1, 1),
    "total_weight": (2, 1, 3 / 2),
    "enc_paym_std": (0.910684, 1, 1.414214),
    "enc_paym_means": (2 / 3, 1, 2),
    "enc_paym_median": (1 / 3, 1, 2),
}


@pytest.fixture(scope="module")
def history(spark):
    return create_df(spark, SCHEMA, *LOANS)


@pytest.fixture(scope="module")
def vocabulary(history):
    return fit_vocabulary(LAYOUT.loans(history))


def test_features_match_hand_computed_values(history, vocabulary):
    features_df = build_wide_features(
        compute_client_totals(history, vocabulary, LAYOUT),
        vocabulary,
        LAYOUT,
        with_depth=True,
    )
    features_pdf = to_pandas(features_df).set_index("id").sort_index()
    assert list(features_pdf.columns) == list(EXPECTED_FEATURES)
    for name, expected in EXPECTED_FEATURES.items():
        assert tuple(features_pdf[name]) == pytest.approx(expected), name


def test_label_join_drops_unlabelled_clients_and_returns_one_row_per_label(
    spark, history
):
    labels_df = create_df(
        spark,
        "id bigint, flag tinyint",
        (1, 0),
        (3, 1),
        (3, 0),
        (9, 1),
        (2, None),
        (None, 1),
    )
    features_df = build_client_features(history, labels_df, layout=LAYOUT)
    assert features_df.columns == [
        "id",
        *(
            name
            for name in EXPECTED_FEATURES
            if name not in ("count_of_loans", "weight")
        ),
        "flag",
    ]
    assert collect_sorted_rows(features_df.select("id", "flag")) == [
        (1, 0),
        (3, 0),
        (3, 1),
    ]


def test_feature_array_order_matches_feature_names(history, vocabulary):
    values = (
        compute_client_totals(history, vocabulary, LAYOUT)
        .where("id = 3")
        .select(feature_array_expr())
        .first()[0]
    )
    assert values == pytest.approx(
        [EXPECTED_FEATURES[name][2] for name in feature_names(vocabulary, LAYOUT)]
    )


def test_new_client_features_match_training_columns(spark, history, vocabulary):
    schema = (
        "extra string, enc_paym_0 smallint, is_zero_loans5 smallint, rn int, id bigint"
    )
    features_df = build_client_features(
        create_df(spark, schema, ("x", 9, 1, 1, 50), ("y", 3, 1, 3, 50)),
        None,
        vocabulary,
        LAYOUT,
    )
    assert features_df.columns == ["id", *feature_names(vocabulary, LAYOUT)]
    row = features_df.first()
    assert (
        row.enc_paym_0_3_x,
        row.enc_paym_0_0_x,
        row.enc_paym_1_0_y,
        row.enc_paym_means,
    ) == (0.75, 0, 0, 6)


def test_layout_supports_custom_column_names(history):
    layout = HistoryLayout(
        key="client", sequence="n", flags=("clean",), dropped=(), payment_marker="month"
    )
    renamed_df = history.toDF("client", "n", "clean", "month0", "month1", "month2")
    features_df = build_client_features(
        renamed_df, layout=HistoryLayout.from_json(layout.to_json())
    )
    assert collect_sorted_rows(
        features_df.select("id", "clean_1_y", "month_median")
    ) == [(1, 1, 1 / 3), (2, 0, 1), (3, 1, 2)]


def test_shards_written_by_pandas_produce_same_features(spark, history, folder):
    history_pdf = to_pandas(history)
    history_pdf.iloc[[2, 0, 1]].to_parquet(folder("first.pq"))
    history_pdf.iloc[[5, 3, 4]].to_parquet(folder("second.pq"))
    shards_df = read_shards(spark, [folder("first.pq"), folder("second.pq")], LAYOUT)
    assert dict(shards_df.dtypes)["enc_paym_1"] == "double"
    assert_same_rows(
        build_client_features(shards_df, layout=LAYOUT),
        build_client_features(history, layout=LAYOUT),
    )


def test_merged_totals_match_full_recompute(history, vocabulary):
    earlier_df, later_df = (
        compute_client_totals(history.where(predicate), vocabulary, LAYOUT)
        for predicate in ("rn = 1", "rn > 1")
    )
    assert_same_rows(
        merge_totals(later_df, earlier_df),
        compute_client_totals(history.where("id <> 2"), vocabulary, LAYOUT),
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.integers(1, 10**12), st.integers(-20, 20)),
        min_size=20,
        max_size=60,
    )
)
def test_attribute_shares_sum_to_one_and_counts_sum_to_loan_count(spark, loans):
    history = create_df(spark, "id bigint, rn bigint, kind bigint", *loans)
    features_pdf = to_pandas(
        build_client_features(history, layout=HistoryLayout(flags=(), dropped=()))
    ).set_index("id")
    assert features_pdf.filter(like="_x").sum(axis=1).to_numpy() == pytest.approx(1)
    assert features_pdf.filter(like="_y").sum(axis=1).to_dict() == Counter(
        client_id for client_id, _, _ in loans
    )


def test_scaled_rows_sum_to_weighted_means(history):
    loans_df = LAYOUT.loans(history)
    summed_df = (
        scale_by_weight(loans_df, ["enc_paym_0"])
        .groupBy("id")
        .agg(F.sum("enc_paym_0").alias("enc_paym_0"))
    )
    assert_same_rows(summed_df, compute_weighted_means(loans_df, ["enc_paym_0"]))


def test_empty_history_produces_empty_feature_table(spark):
    features_df = build_client_features(create_df(spark, SCHEMA), layout=LAYOUT)
    assert features_df.columns == [
        "id",
        "total_weight",
        "enc_paym_std",
        "enc_paym_means",
        "enc_paym_median",
    ]
    assert features_df.count() == 0


def test_required_columns_are_validated(history):
    with pytest.raises(SchemaError, match="pre_loans_total_overdue, is_zero_loans530"):
        build_client_features(history)
    with pytest.raises(SchemaError, match="not numeric: rn"):
        build_client_features(history.withColumn("rn", lit("1")), layout=LAYOUT)


def test_shuffle_count_is_independent_of_column_count(spark, history, small_dir):
    wide_df = build_client_features(
        spark.read.parquet(f"{small_dir}/loan_history.parquet")
    )
    assert (
        get_physical_plan(wide_df).count("Exchange")
        == get_physical_plan(build_client_features(history, layout=LAYOUT)).count(
            "Exchange"
        )
        == 1
    )


def test_history_is_scanned_once_and_sort_merge_joined_to_labels(spark, small_dir):
    history, labels_df = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("loan_history", "default_labels")
    )
    plan = get_physical_plan(build_client_features(history, labels_df))
    assert (plan.count("FileScan"), plan.count("SortMergeJoin")) == (2, 1)
    assert "HashJoin" not in plan and "Broadcast" not in plan


def test_columns_without_layout_role_are_treated_as_attributes(history):
    extra_columns = ["side", "delivery", "update_id"]
    features_df = build_client_features(
        history.withColumns(dict.fromkeys([*extra_columns, "shard"], lit(1))),
        layout=LAYOUT,
    )
    assert set(features_df.columns) - {"id", *EXPECTED_FEATURES} == {
        f"{name}_1_{suffix}" for name in extra_columns for suffix in "xy"
    }


def test_extra_label_columns_are_preserved_and_name_collisions_raise(
    spark, history, vocabulary
):
    labels_df = create_df(spark, "flag int, loan_rows string, id int", (1, "own", 2))
    features_df = build_client_features(history, labels_df, vocabulary, LAYOUT)
    assert collect_sorted_rows(features_df.select("id", *features_df.columns[-2:])) == [
        (2, "own", 1)
    ]
    with pytest.raises(SchemaError, match="clash.*Total_Weight"):
        build_client_features(
            history,
            labels_df.withColumnRenamed("loan_rows", "Total_Weight"),
            vocabulary,
            LAYOUT,
        )


def test_indicator_aggregation_fits_whole_stage_codegen_limit(spark, small_dir, capsys):
    history = spark.read.parquet(f"{small_dir}/loan_history.parquet")
    totals_df = compute_client_totals(
        history, fit_vocabulary(STANDARD_LAYOUT.loans(history))
    )
    totals_df.collect()
    totals_df.explain("codegen")
    stages = capsys.readouterr().out.split("== Subtree")[1:]
    (stage,) = [
        stage
        for stage in stages
        if re.match(r".*\n.*HashAggregate\(keys=\[id#\w+, word_no", stage)
    ]
    max_method_size = int(re.search(r"maxMethodCodeSize:(\d+)", stage)[1])
    assert max_method_size <= int(SESSION_DEFAULTS["spark.sql.codegen.hugeMethodLimit"])
