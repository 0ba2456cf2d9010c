"""Test joining results back to documents when the results are too large to broadcast."""

import pytest
from pyspark.sql.functions import coalesce, length, lit, when

from loanloom.llm.joins import join_annotations, row_key, anti_join_by_key
from loanloom.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, assert_rows_equal, create_documents_df


@pytest.mark.usefixtures("at_scale")
def test_annotation_join_and_anti_join_affect_only_matching_rows(spark):
    documents_df = materialize(
        create_documents_df(spark, [*EDGE_CASE_ROWS, *[(7, "hot")] * 40])
    )
    is_short = coalesce(length("text") < 10, lit(True))
    annotations_df = materialize(
        documents_df.filter(is_short)
        .select(row_key().alias("key"), lit("short"))
        .distinct()
    )

    annotated_df, annotation_col = join_annotations(
        documents_df, row_key(), annotations_df
    )
    assert annotated_df.columns == [*documents_df.columns, annotation_col]
    assert_rows_equal(
        annotated_df,
        documents_df.withColumn(annotation_col, when(is_short, "short")).collect(),
    )
    assert_rows_equal(
        anti_join_by_key(documents_df, row_key(), annotations_df.select("key")),
        documents_df.filter(~is_short).collect(),
    )
