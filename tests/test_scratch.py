"""Tests for materialized intermediate tables."""

from loanloom.sources.files import exists
from loanloom.sources.scratch import materialize, release_materialized


def test_release_deletes_files_only_when_given_materialized_dataframe(spark, folder):
    spark.range(5).write.parquet(folder("input"))
    input_df = spark.read.parquet(folder("input"))
    materialized_df = materialize(input_df)
    files = materialized_df.inputFiles()
    release_materialized(input_df)
    release_materialized(materialized_df.filter("id > 1"))
    assert input_df.count() == materialized_df.count() == 5

    release_materialized(materialized_df)
    assert files and not any(exists(spark, path) for path in files)
