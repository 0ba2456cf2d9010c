"""Train in a separate Spark session, with and without a hot key in ``id``, and print digests of the scores."""

import sys

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, expr, xxhash64

from loanloom.models.boosting import TreeSettings, fit_trees, with_score
from loanloom.models.stages import build_table_examples
from loanloom.operators.skew import HOT_KEY_SETTING
from loanloom.session import STARTUP_SETTINGS


def main(table_path: str, cores: str) -> None:
    settings = STARTUP_SETTINGS | {
        "spark.sql.shuffle.partitions": cores,
        HOT_KEY_SETTING: "1000",
    }
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .config(map=settings)
        .getOrCreate()
    )
    examples_df = build_table_examples(spark.read.parquet(table_path))
    for train_df in (
        examples_df,
        examples_df.withColumn("id", expr("IF(id % 3 = 0, 0, id)")),
    ):
        scored_df = with_score(fit_trees(train_df, TreeSettings(rounds=3)), examples_df)
        print(scored_df.agg(bit_xor(xxhash64("id", "score"))).first()[0])


if __name__ == "__main__":
    main(*sys.argv[1:])
