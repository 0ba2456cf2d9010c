"""Tests for table storage, shard ingestion, label files and checkpoint folders."""

import gzip
import os
from contextlib import suppress
from datetime import datetime
from math import inf
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from loanloom.errors import SchemaError, StorageError
from loanloom.layout import HistoryLayout
from loanloom.sources import plain, stored
from loanloom.sources.deliveries import fingerprint_files, read_shards
from loanloom.sources.label_files import read_label_lines, read_labels
from loanloom.sources.plain import PlainTable, write_table
from loanloom.sources.scratch import CHECKPOINT_SETTING, get_checkpoint_folder
from loanloom.sources.stored import StoredTable, read_table
from tests.support import (
    get_max_partition_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    setting,
)

SCHEMA = "value string, key int"
MINIMAL_LAYOUT = HistoryLayout(flags=(), dropped=())


def stop(notes):
    raise InterruptedError


def read_with_external_tools(spark, path):
    rows = collect_sorted_rows(spark.read.parquet(path))
    assert (
        sorted(pd.read_parquet(path).itertuples(index=False, name=None))
        == rows
        == collect_sorted_rows(read_table(spark, path))
    )
    return rows


def test_readers_see_only_latest_release(spark, folder):
    write_table(create_df(spark, SCHEMA, ("old", 1)), folder("t"), {"a": 1})
    latest = write_table(
        read_table(spark, folder("t")).selectExpr("key * 2D AS other"), folder("t")
    )
    assert read_with_external_tools(spark, folder("t")) == [(2.0,)]
    assert (latest.notes, latest.unused_folders()) == ({}, [])


def test_interrupted_write_is_not_visible_and_retry_succeeds(spark, folder):
    write_table(create_df(spark, SCHEMA, ("old", 1)), folder("t"))
    with pytest.raises(InterruptedError):
        PlainTable(spark, folder("t"), stop).replace(
            create_df(spark, SCHEMA, ("new", 1))
        )
    with pytest.raises(PySparkException):
        write_table(
            spark.range(9).select(
                when(col("id") == 8, raise_error("lost")).otherwise(1)
            ),
            folder("t"),
        )
    assert read_with_external_tools(spark, folder("t")) == [("old", 1)]
    write_table(create_df(spark, SCHEMA, ("new", 1)), folder("t"))
    assert read_with_external_tools(spark, folder("t")) == [("new", 1)]


def test_release_from_previous_run_is_archived_not_deleted(spark, folder, monkeypatch):
    write_table(create_df(spark, SCHEMA, ("old", 1)), folder("t"))
    monkeypatch.setattr(plain, "_own_releases", set())
    (archived_path,) = write_table(
        create_df(spark, SCHEMA, ("new", 1)), folder("t")
    ).unused_folders()
    assert read_with_external_tools(spark, folder("t")) == [("new", 1)]
    assert collect_sorted_rows(read_table(spark, archived_path)) == [("old", 1)]


@pytest.mark.parametrize(
    ("published", "partition_by"), [(False, []), (True, []), (True, ["key"])]
)
def test_folder_with_unmanaged_files_is_rejected_and_unchanged(
    spark, folder, published, partition_by
):
    df = create_df(spark, SCHEMA, ("old", 1))
    if published:
        write_table(df, folder("t"), partition_by=partition_by)
    df.write.mode("append").partitionBy(partition_by).parquet(folder("t"))
    with pytest.raises(StorageError, match="no job of this library published"):
        write_table(df, folder("t"))
    assert spark.read.parquet(folder("t")).count() == 1 + published


def test_upserts_insert_replace_and_delete(spark, folder):
    table = StoredTable(spark, folder("t"), ["key"])
    table.replace(
        create_df(
            spark, SCHEMA, ("a", 1), ("a", 1), ("b", 2), ("c", 3), ("c", 3), ("n", None)
        ),
        {"kept": 1},
    )
    table.upsert(
        create_df(spark, SCHEMA, ("A", 1), ("D", 4)),
        create_df(spark, "key int", (2,), (None,)),
        {"added": 2},
    )
    table.upsert(
        create_df(spark, "key int, value string", (2, "B")),
        create_df(spark, "key int", (2,), (4,)),
    )
    reopened = StoredTable(spark, folder("t"))
    assert collect_sorted_rows(reopened.read()) == [
        ("A", 1),
        ("B", 2),
        ("c", 3),
        ("c", 3),
        ("n", None),
    ]
    assert collect_sorted_rows(
        reopened.read(create_df(spark, "key int", (1,), (4,)))
    ) == [("A", 1)]
    assert reopened.notes == {"kept": 1, "added": 2}


def test_upsert_can_add_new_column(spark, folder):
    table = StoredTable(spark, folder("t"), ["key"])
    table.upsert(create_df(spark, SCHEMA, ("a", 1)))
    table.upsert(create_df(spark, "key int, extra double", (2, 0.5)))
    assert collect_sorted_rows(table.read()) == [(None, 2, 0.5), ("a", 1, None)]


def test_single_key_batch_reads_and_compacts_one_bucket(spark, folder, monkeypatch):
    def get_buckets(files):
        return {path.split("/")[-2] for path in files}

    monkeypatch.setattr(stored, "MAX_LAYERS", 2)
    table = StoredTable(spark, folder("t"), ["key"])
    key_df = create_df(spark, "key bigint", (7,))
    table.replace(create_df(spark, SCHEMA, *(("first", i) for i in range(100))))
    initial_files = set(table.read().inputFiles())
    for step in range(4):
        table.upsert(create_df(spark, SCHEMA, (f"v{step}", 7)), notes={"step": step})
        assert len(get_buckets(table.read(key_df).inputFiles())) == 1
    assert len(get_buckets(initial_files)) == stored.DEFAULT_BUCKETS
    assert len(get_buckets(initial_files ^ set(table.read().inputFiles()))) == 1
    assert collect_sorted_rows(table.read()) == [
        *(("first", i) for i in range(100) if i != 7),
        ("v3", 7),
    ]
    assert "Join" not in get_physical_plan(table.read())
    assert (table.notes, len(table.unused_folders())) == ({"step": 3}, 6)


@pytest.mark.usefixtures("hot_keys", "plain_shuffles")
def test_upsert_spreads_hot_and_null_keys_across_partitions(spark, folder):
    table = StoredTable(spark, folder("t"), ["id", "rn"])
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END"
    with (
        setting(spark, "spark.sql.files.maxRecordsPerFile", 100),
        setting(spark, "spark.sql.files.maxPartitionBytes", 4096),
    ):
        table.replace(
            spark.range(3_000).selectExpr(f"{key_expr} AS id", f"{key_expr} AS rn")
        )
        table.upsert(
            create_df(spark, "id int, rn int", (-1, 1)),
            deleted=create_df(spark, "id int, rn int", (1, 1), (4, 4)),
        )
        assert table.read().count() == 2_999
        assert get_max_partition_rows(table.read()) < 1_000


def test_interrupted_upsert_leaves_table_unchanged(spark, folder):
    StoredTable(spark, folder("t"), ["key"]).replace(
        create_df(spark, SCHEMA, ("old", 1))
    )
    with pytest.raises(InterruptedError):
        StoredTable(spark, folder("t"), ["key"], stop).upsert(
            create_df(spark, SCHEMA, ("new", 1))
        )
    assert collect_sorted_rows(read_table(spark, folder("t"))) == [("old", 1)]


def test_uncommitted_table_cannot_be_read(spark, folder):
    with suppress(InterruptedError):
        StoredTable(spark, folder("t"), ["key"], stop).replace(
            create_df(spark, SCHEMA, ("new", 1))
        )
    with pytest.raises(StorageError, match="no complete table"):
        StoredTable(spark, folder("t")).read()


def test_second_concurrent_writer_fails(spark, folder):
    first = StoredTable(spark, folder("t"), ["key"])
    second = StoredTable(spark, folder("t"), ["key"])
    first.replace(create_df(spark, SCHEMA, ("first", 1)))
    with pytest.raises(StorageError, match="another job"):
        second.replace(create_df(spark, SCHEMA, ("second", 1)))
    assert collect_sorted_rows(read_table(spark, folder("t"))) == [("first", 1)]


def test_read_shards_merges_schemas_and_reports_file_with_missing_columns(
    spark, tmp_path
):
    shards_dir = tmp_path / "my shards"
    (shards_dir / "kind=4").mkdir(parents=True)
    pd.DataFrame({"id": [1], "rn": [1]}).to_parquet(shards_dir / "a.parquet")
    pd.DataFrame({"role": [3.0], "rn": [1], "id": [2]}).to_parquet(
        shards_dir / "b.parquet"
    )
    pd.DataFrame({"rn": [1], "id": [3]}).to_parquet(shards_dir / "kind=4" / "c.parquet")
    history = read_shards(spark, [str(shards_dir)], MINIMAL_LAYOUT).select(
        "id", "role", "kind"
    )
    assert collect_sorted_rows(history) == [
        (1, None, None),
        (2, 3.0, None),
        (3, None, 4),
    ]
    pd.DataFrame({"id": [4]}).to_parquet(shards_dir / "short.parquet")
    with pytest.raises(SchemaError, match="short.parquet lacks required columns: rn"):
        read_shards(spark, [str(shards_dir)], MINIMAL_LAYOUT)


def test_shards_are_unioned_by_name_with_one_scan_per_schema(spark, folder):
    create_df(spark, "id bigint, rn bigint, c bigint", (1, 1, 2**40)).write.parquet(
        folder("a")
    )
    create_df(spark, "id bigint, rn bigint, c bigint", (2, 1, 5)).write.parquet(
        folder("b")
    )
    write_table(
        create_df(spark, "d string, c smallint, rn int, id bigint", ("x", 6, 1, 3)),
        folder("c"),
    )
    history = read_shards(
        spark, [folder("a"), folder("b"), folder("c")], MINIMAL_LAYOUT
    )
    assert history.dtypes == [
        ("id", "bigint"),
        ("rn", "bigint"),
        ("c", "bigint"),
        ("d", "string"),
    ]
    assert collect_sorted_rows(history) == [
        (1, 1, 2**40, None),
        (2, 1, 5, None),
        (3, 1, 6, "x"),
    ]
    assert get_physical_plan(history).count("FileScan") == 2


def test_schema_error_identifies_shard_missing_required_column(spark, folder):
    create_df(spark, "id bigint, rn bigint", (1, 1)).write.parquet(folder("whole"))
    create_df(spark, "id bigint", (2,)).write.parquet(folder("short"))
    with pytest.raises(SchemaError, match="short/.* lacks required columns: rn"):
        read_shards(spark, [folder("whole"), folder("short")], MINIMAL_LAYOUT)


def test_fingerprint_changes_with_file_modification_time(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,flag\n1,0\n")
    before = fingerprint_files(spark, [str(tmp_path)])
    assert fingerprint_files(spark, [str(tmp_path)]) == before
    os.utime(tmp_path / "a.csv", (0, 1000))
    assert fingerprint_files(spark, [str(tmp_path)]) != before


def test_read_labels_accepts_any_column_order_extra_columns_and_decimal_flags(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        f"\ufeffflag,id,ratio\n1.0,{2**63 - 1},-inf\n,2,3\n"
    )
    csv_with_index = b',"id",note,flag,cards\r\n0,3.0,"a, ""b""",0,NA\r\n1,4,,NaN,7\r\n'
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(csv_with_index))
    labels = read_labels(spark, str(tmp_path))
    assert (
        labels.schema.simpleString()
        == "struct<id:bigint,flag:tinyint,ratio:double,note:string,cards:bigint>"
    )
    assert collect_sorted_rows(labels) == [
        (2, None, 3.0, None, None),
        (3, 0, None, 'a, "b"', None),
        (4, None, None, None, 7),
        (2**63 - 1, 1, -inf, None, None),
    ]


@pytest.mark.parametrize(
    "text",
    ["id,outcome\n1,0\n", "id,flag\n1,yes\n", "id,flag\n1,0.5\n", "id,flag\n1,0,0\n"],
)
def test_read_labels_rejects_malformed_file(spark, tmp_path, text):
    (tmp_path / "labels.csv").write_text(text)
    with pytest.raises(Exception, match="labels.csv"):
        read_labels(spark, str(tmp_path)).collect()


def test_raw_lines_are_numbered_across_file_splits(spark, tmp_path):
    # The carriage returns and the blank line are synthetic edge cases.
    files = {
        "a.csv": ["id,flag\r", "", *(f"{i},1\r" for i in range(300))],
        "b.csv": ["id,flag", "1,0"],
    }
    for name, lines in files.items():
        Path(tmp_path, name).write_bytes("\n".join(lines).encode())
        os.utime(tmp_path / name, (0, 86_400))
    with setting(spark, "spark.sql.files.maxPartitionBytes", 256):
        rows = (
            read_label_lines(spark, str(tmp_path))
            .orderBy("file_name", "line_id")
            .collect()
        )
    expected = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    assert [(row.file_name, row.line_no, row.line_text) for row in rows] == expected
    assert {row.delivered_at for row in rows} == {datetime(1970, 1, 2)}


def create_mock_session(spark, master, settings):
    """Return a mock session with the given master and settings, and no checkpoint folder set."""
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(
        sparkContext=context, conf=settings, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_cluster_session_requires_shared_checkpoint_folder(spark):
    assert (
        get_checkpoint_folder(
            create_mock_session(spark, "yarn", {CHECKPOINT_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(StorageError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(create_mock_session(spark, "yarn", {}))


def test_local_session_gets_default_checkpoint_folder(spark):
    assert Path(
        get_checkpoint_folder(create_mock_session(spark, "local[2]", {})).removeprefix(
            "file://"
        )
    ).is_dir()
