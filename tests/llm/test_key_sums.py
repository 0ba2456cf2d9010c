"""Test sums over packed keys against a dictionary-based reference."""

import random

import numpy as np
import pytest
from pyspark.sql import GroupedData

from loanloom.llm import key_sums
from tests.support import create_df, collect_sorted_rows


@pytest.mark.usefixtures("at_scale")
def test_sum_by_keys_is_exact_across_buckets_and_blocks_with_hot_key(
    spark, monkeypatch
):
    monkeypatch.setattr(key_sums, "ENTRIES_PER_BUCKET", 5)
    monkeypatch.setattr(key_sums, "KEY_BYTES_PER_GROUP", 400)
    rng = random.Random(0)
    lookup = {key: key / 4 for key in range(-20, 20, 2)}
    keys_by_row = {
        row * 1_500: [rng.randrange(-30, 30) for _ in range(row)] + [4] * row
        for row in range(30)
    }
    keys_by_row |= {2**33: [99], 2**34: [], 2**35: [-2]}
    packed_rows = [
        (row, np.array(keys, np.int64).tobytes()) for row, keys in keys_by_row.items()
    ]
    lookup_df = create_df(
        spark,
        "key long, gain double, hits long",
        *((key, gain, 1) for key, gain in lookup.items()),
    )
    sums_df = key_sums.sum_by_keys(
        create_df(spark, "row long, keys binary", *packed_rows),
        lookup_df,
        ["gain", "hits"],
    )
    gains_by_row = {
        row: [lookup[key] for key in keys if key in lookup]
        for row, keys in keys_by_row.items()
    }
    assert collect_sorted_rows(sums_df) == [
        (row, sum(gains), len(gains)) for row, gains in gains_by_row.items() if gains
    ]


def test_many_lookups_do_not_replicate_lookup_table(spark, monkeypatch):
    monkeypatch.setattr(key_sums, "KEY_BYTES_PER_GROUP", 1_600)
    right_dfs = []
    original_cogroup = GroupedData.cogroup
    monkeypatch.setattr(
        GroupedData,
        "cogroup",
        lambda left, right: right_dfs.append(right._df)
        or original_cogroup(left, right),
    )
    lookup_df = create_df(
        spark, "key long, gain double", *((key, 1.0) for key in range(100))
    )
    packed_df = create_df(
        spark,
        "row long, keys binary",
        *((row * 5_000, np.arange(100).tobytes()) for row in range(20)),
    )
    assert collect_sorted_rows(
        key_sums.sum_by_keys(packed_df, lookup_df, ["gain"])
    ) == [(row * 5_000, 100.0) for row in range(20)]
    assert [df.count() for df in right_dfs] == [100]
