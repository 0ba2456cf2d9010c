"""Shares and counts of category values in long format, which supports any cardinality."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, lit, translate

from loanloom.functions.numbers import ratio_or_zero, recency
from loanloom.functions.sql import name_at
from loanloom.operators.codes import explode_codes
from loanloom.operators.skew import join_lookup, split_hot_keys
from loanloom.sources.scratch import materialize


def compute_category_shares(
    loans: DataFrame, attributes: Sequence[str], labels: DataFrame | None = None
) -> DataFrame:
    """Return one row per client and observed value: ``id``, ``attribute``, ``code``, ``loan_rows``, ``share``.

    A loan with a null attribute produces no row but still counts in the denominator. If ``labels``
    (one row per client) is given, only labelled clients are kept and the output includes ``flag``.
    """
    clients = loans.groupBy("id").agg(F.sum(recency()).alias("_rn_sum"))
    label_cols = []
    if labels is not None:
        clients, label_cols = clients.join(labels, "id"), ["flag"]

    def aggregate_shares(df: DataFrame) -> DataFrame:
        codes_df = explode_codes(
            df, attributes, keep=["id", "rn", "_rn_sum", *label_cols]
        ).filter(col("code").isNotNull())
        return codes_df.groupBy("id", *label_cols, "position", "code").agg(
            count("*").alias("loan_rows"),
            ratio_or_zero(F.sum(recency()), F.max("_rn_sum")).alias("share"),
        )

    shares = (
        split_hot_keys(loans, "id").colocate().join(clients).aggregate(aggregate_shares)
    )
    return shares.select(
        "id",
        *label_cols,
        name_at(attributes, "position").alias("attribute"),
        "code",
        "loan_rows",
        "share",
    )


def compute_text_shares(loans: DataFrame, attribute: str) -> DataFrame:
    """Compute category shares for one text attribute. Values are compared exactly and never truncated.

    ``name_clash`` flags values that differ from another only in ASCII letter case, because their
    ``indicator`` column names would collide in a wide table.
    """
    lowercase_code = translate("code", string.ascii_uppercase, string.ascii_lowercase)
    shares = materialize(compute_category_shares(loans, [attribute])).withColumn(
        "folded", lowercase_code
    )
    collisions = shares.groupBy("folded").agg(
        (count_distinct("code") > 1).alias("name_clash")
    )
    return join_lookup(shares, collisions, "folded").select(
        "id",
        col("code").alias(attribute),
        concat(lit(f"{attribute}_"), "code").alias("indicator"),
        "loan_rows",
        "share",
        "name_clash",
    )
