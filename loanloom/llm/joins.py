"""Join results back to their source rows, regardless of null or duplicate ids and extra columns.

Results too large to broadcast are joined only to documents that pass a membership filter on the join
key. Pass results for only the affected rows, so the remaining texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, xxhash64

from loanloom.llm.sieve import split_by_membership
from loanloom.operators.columns import get_unique_column_name
from loanloom.operators.skew import skew_aware_join, fits_broadcast


def row_key(*extra_columns: Column | str) -> Column:
    """Build a join key from the document id and a hash of the text and ``extra_columns``.

    Rows with the same key get the same result, so it can be joined back even with null or duplicate ids.
    """
    return struct("doc_id", xxhash64("text", *extra_columns).alias("content"))


def join_annotations(
    documents: DataFrame, key: Column, annotations: DataFrame
) -> tuple[DataFrame, str]:
    """Left join ``annotations`` on its first column and add its second, which is null where ``key`` has no match.

    Returns the documents with all their columns, and the unique name generated for the added column.
    """
    key_name = get_unique_column_name("key", documents)
    annotation_name = get_unique_column_name("note", documents)
    return (
        _join_on_key(
            documents, key, annotations.toDF(key_name, annotation_name), "left"
        ),
        annotation_name,
    )


def anti_join_by_key(
    documents: DataFrame, key: Column, rejected_keys: DataFrame
) -> DataFrame:
    """Return the documents whose ``key`` is not in the single-column DataFrame ``rejected_keys``."""
    return _join_on_key(
        documents,
        key,
        rejected_keys.toDF(get_unique_column_name("key", documents)),
        "left_anti",
    )


def _join_on_key(
    documents: DataFrame, key: Column, results: DataFrame, how: str
) -> DataFrame:
    """Left join or anti join the documents, matching ``key`` to the first column of ``results``."""
    key_name = results.columns[0]
    added_fields = results.schema.fields[1:]

    def join_results(df: DataFrame) -> DataFrame:
        return skew_aware_join(
            df.withColumn(key_name, key), results, [key_name], how
        ).drop(key_name)

    if fits_broadcast(results):
        return join_results(documents)
    unmatched, candidates = split_by_membership(
        documents, key, results.select(key_name)
    )
    return join_results(candidates).union(
        unmatched.select(
            "*", *(lit(None).cast(field.dataType) for field in added_fields)
        )
    )
