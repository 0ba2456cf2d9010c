"""Tests for data job outputs and behaviour on failure or rerun."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from loanloom.errors import SchemaError
from loanloom.plans import datasets
from loanloom.queries.tables import TableReader
from loanloom.sources.deliveries import read_shards
from loanloom.sources.files import canonicalise_path
from loanloom.sources.label_files import write_labels
from loanloom.sources.plain import write_table
from loanloom.sources.stored import read_table
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return TableReader(spark, odd_dir)


@pytest.mark.usefixtures("hot_keys")
def test_split_history_assigns_each_client_to_single_split(spark, tables, folder):
    labels = write_labels(tables.read("default_labels"), folder("labels"))
    clients_df = datasets.split_history(spark, tables.shards(), labels, folder("split"))
    output_path = folder("split")
    assert not {"flag", "side"} & set(
        read_shards(spark, [output_path, f"{output_path}/side=training"]).columns
    )
    for split_name, held_out in {"training": False, "validation": True}.items():
        counts_df = (
            spark.read.parquet(f"{output_path}/side={split_name}")
            .groupBy("id", "flag")
            .count()
        )
        assert collect_sorted_rows(counts_df) == collect_sorted_rows(
            clients_df.filter(col("held_out") == held_out).drop("held_out")
        )


def test_exported_matrix_is_plain_parquet_with_feature_names(spark, tables, folder):
    for _ in range(2):
        exported = datasets.export_training_matrix(
            spark, tables.path("application_facts"), folder("matrix")
        )
    feature_columns = tables.read("application_facts").columns[1:-1]
    assert exported.notes == {"features": feature_columns}
    assert spark.read.parquet(folder("matrix")).columns == [
        "id",
        *feature_columns,
        "flag",
        "class_weight",
    ]
    assert (
        pq.read_table(folder("matrix")).num_rows
        == tables.read("application_facts").filter("flag IN (0, 1)").count()
    )
    with pytest.raises(SchemaError, match="flag"):
        datasets.export_training_matrix(
            spark, tables.path("loan_history"), folder("matrix")
        )
