"""Cleaning, joins and class weights for loan default labels."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    inline,
    least,
    lit,
    regexp_replace,
    size,
    struct,
    when,
)

from loanloom.operators.columns import (
    KEY_AND_LABEL,
    cast_key_label,
    columns_except,
    forbid_columns,
    require_columns,
)
from loanloom.operators.skew import split_hot_keys

CLASSES = (0, 1)
WHITESPACE_CHARS = " \t\r"
ID_PATTERN = r"\A[0-9]{1,18}\z"
VALID_FLAG_STRINGS = ("0", "1", "0.0", "1.0")


def filter_labelled_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a known outcome (``flag`` is 0 or 1)."""
    require_columns(df, KEY_AND_LABEL)
    return cast_key_label(df.filter(col("flag").isin(*CLASSES)))


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the label rows with a non-null ``id`` and a known outcome. Duplicates are kept."""
    return filter_labelled_rows(labels).filter(col("id").isNotNull())


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one ``id`` and ``flag`` per client. A client with conflicting labels is treated as defaulted."""
    return filter_valid_labels(labels).groupBy("id").agg(F.max("flag").alias("flag"))


def join_labels(clients: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join a one-row-per-client table to the valid labels, keeping all label columns. Drops unlabelled clients.

    Both sides scale with the number of clients, so this uses a sort-merge join, which can spill to disk.
    """
    forbid_columns(labels, columns_except(clients, ["id"]), "the label table")
    split = split_hot_keys(filter_valid_labels(labels), "id")
    return replace(split, ordinary=split.ordinary.hint("merge")).join(clients).rows()


def compute_label_coverage(history: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the clients, loans and labels that ``join_labels`` would drop, duplicate or keep, by ``status``."""
    loan_counts_df = (
        history.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(F.count("*").alias("loan_rows"))
    )
    label_counts_df = (
        labels.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count("*").alias("label_rows"),
            count_if(col("flag") == 0).alias("repaid"),
            count_if(col("flag") == 1).alias("defaulted"),
        )
    )
    valid_count = col("repaid") + col("defaulted")
    status = (
        when(col("loan_rows") == 0, "no_history")
        .when(valid_count == 0, "unlabelled")
        .when(least("repaid", "defaulted") > 0, "conflicting")
        .when(valid_count > 1, "repeated")
        .otherwise("clean")
    )
    return (
        loan_counts_df.join(label_counts_df, "id", "full")
        .fillna(0)
        .groupBy(status.alias("status"))
        .agg(
            F.count("*").alias("clients"),
            F.sum("loan_rows").alias("loan_rows"),
            F.sum("label_rows").alias("label_rows"),
            F.sum(when(col("loan_rows") > 0, valid_count).otherwise(0)).alias(
                "joined_rows"
            ),
        )
    )


def compute_class_balance(labels: DataFrame) -> DataFrame:
    """Compute ``label_rows``, ``share`` and the balanced ``class_weight`` for each non-null flag."""
    count = col("label_rows")
    summary_df = _count_classes(labels).agg(
        collect_list(struct("flag", count)).alias("classes"),
        F.sum(count).alias("all"),
        F.max(count).alias("largest"),
    )
    return summary_df.select(inline("classes"), "all", "largest").select(
        "flag",
        count,
        (count / col("all")).alias("share"),
        (col("largest") / count).alias("class_weight"),
    )


def collect_class_counts(df: DataFrame) -> dict[int, int]:
    """Collect the row count for each non-null flag to the driver."""
    return dict(_count_classes(df).collect())


def _count_classes(df: DataFrame) -> DataFrame:
    """Count rows per non-null flag. Returns at most 256 rows, since ``flag`` is a tinyint."""
    flags_df = cast_key_label(df.select("flag")).filter(col("flag").isNotNull())
    return flags_df.groupBy("flag").agg(F.count("*").alias("label_rows"))


def lookup_by_class(values: Mapping[int, float]) -> Column:
    """Look up each row's flag in ``values``, returning null for unmapped flags."""
    return coalesce(
        *(when(col("flag") == flag, value) for flag, value in values.items()), lit(None)
    )


def class_weight(counts: Mapping[int, int]) -> Column:
    """Return the row weight that balances the classes: the majority class count divided by the row's class count."""
    return lookup_by_class(
        {flag: max(counts.values()) / count for flag, count in counts.items()}
    ).cast("double")


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """Parse raw label file lines, skipping each file's header. Malformed lines never fail the job.

    Adds ``status``: ``blank``, ``field_count``, ``bad_id``, ``bad_flag`` or ``ok``. Only ``ok``
    lines get an ``id`` and a ``flag``. Fields may be whitespace-padded and double-quoted.
    """

    def trim_whitespace(text: Column) -> Column:
        return btrim(text, lit(WHITESPACE_CHARS))

    def parse_field(position: int) -> Column:
        return regexp_replace(
            trim_whitespace(get("_fields", position)), r'(?s)\A"(.*)"\z', "$1"
        )

    status = (
        when(trim_whitespace(col("line_text")) == "", "blank")
        .when(size("_fields") != 2, "field_count")
        .when(~col("_id").rlike(ID_PATTERN), "bad_id")
        .when(~col("_flag").isin(*VALID_FLAG_STRINGS), "bad_flag")
        .otherwise("ok")
    )
    is_valid = col("status") == "ok"
    return (
        lines.filter(col("line_no") != 1)
        .withColumn("_fields", F.split("line_text", ","))
        .withColumns({"_id": parse_field(0), "_flag": parse_field(1)})
        .withColumn("status", status)
        .withColumn("id", when(is_valid, col("_id").try_cast("bigint")))
        .withColumn(
            "flag", when(is_valid, col("_flag").startswith("1").cast("tinyint"))
        )
        .drop("_fields", "_id", "_flag")
    )


def get_latest_labels(lines: DataFrame) -> DataFrame:
    """Return each client's latest valid label as ``id``, ``delivered_at``, ``line_id`` and ``flag``."""
    valid_df = parse_label_lines(lines).filter(col("status") == "ok")
    latest_record = F.max(struct("delivered_at", "line_id", "flag"))
    return (
        valid_df.groupBy("id")
        .agg(latest_record.alias("newest"))
        .select("id", "newest.*")
    )
