"""Tests for building wide feature tables from column-pruned scans and packed totals on any Spark session."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from loanloom.operators.codes import count_codes
from loanloom.sources.deliveries import write_shards
from loanloom.sources.plain import write_table
from loanloom.sources.scratch import materialize
from tests.support import get_physical_plan, collect_sorted_rows

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.mark.parametrize(("own", "used"), [(None, "2500"), ("7000", "7000")])
def test_write_applies_huge_method_limit_and_restores_session_config(
    spark, folder, monkeypatch, own, used
):
    session = spark.newSession()
    limits = []
    original_write = DataFrameWriter.parquet
    if own:
        session.conf.set(HUGE_METHOD_LIMIT_KEY, own)

    def spy_write(writer, *args, **kwargs):
        limits.append(session.conf.get(HUGE_METHOD_LIMIT_KEY))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    write_shards(session.range(3).selectExpr("id", "0 AS shard"), folder("shards"))
    assert limits == [used] and session.conf.get(HUGE_METHOD_LIMIT_KEY, None) == own


def test_count_codes_uses_fused_column_pruned_scans_for_file_sources(spark):
    df = spark.range(30).selectExpr(
        *(f"nullif(id % {modulus}, 1) AS code_{modulus}" for modulus in range(2, 22))
    )
    counts = count_codes(materialize(df), df.columns)
    assert get_physical_plan(counts).count(
        "FileScan"
    ) == 3 and "lambdafunction" not in get_physical_plan(counts)
    assert get_physical_plan(count_codes(df, df.columns)).count("Range") == 1
    assert collect_sorted_rows(counts) == collect_sorted_rows(
        count_codes(df, df.columns)
    )


def test_wide_table_float_columns_skip_dictionary_encoding(spark, folder):
    share_exprs = (f"float(id % 3 / 2) AS Share_{i}" for i in range(70))
    write_table(
        spark.range(0, 500, 1, 1).selectExpr("tinyint(id % 3) AS loans", *share_exprs),
        folder("wide"),
    )
    (file,) = Path(folder("wide")).glob("*.parquet")
    row_group = pq.read_metadata(file).row_group(0)
    assert [row_group.column(i).has_dictionary_page for i in range(71)] == [True] + [
        False
    ] * 70
