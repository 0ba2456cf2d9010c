"""Bitmap prefilter (a single-hash Bloom filter) that avoids shuffling rows with no join match.

Per-document results grow with the corpus and cannot be broadcast, but a bitmap of their keys can. The
filter has no false negatives, so rows it rejects stay in their input partition and only candidate matches
are shuffled for the exact join. A saturated bitmap gives more false positives but does not affect results.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    floor,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from loanloom.operators.columns import get_unique_column_name
from loanloom.sources.scratch import materialize

FILTER_SIZE_CONF_KEY = "spark.loanloom.sieveBytes"
DEFAULT_FILTER_BYTES = 64 << 20
BITS_PER_KEY = 64
# Size of the bitmaps produced by Spark's bitmap_construct_agg.
PAGE_BITS = 32_768


class MembershipSplit(NamedTuple):
    """Rows whose key is definitely not in the set (``absent``) and rows whose key may be (``possible``)."""

    absent: DataFrame
    possible: DataFrame


def split_by_membership(df: DataFrame, key: Column, keys: DataFrame) -> MembershipSplit:
    """Split ``df`` by whether ``key`` may be in ``keys``, a materialized table with one column of the same type.

    The ``FILTER_SIZE_CONF_KEY`` session setting caps the bitmap size. Each output scans ``df`` once.
    """
    max_pages = (
        8
        * int(df.sparkSession.conf.get(FILTER_SIZE_CONF_KEY, str(DEFAULT_FILTER_BYTES)))
        // PAGE_BITS
    )
    num_pages = max(
        1, min(math.ceil(keys.count() * BITS_PER_KEY / PAGE_BITS), max_pages)
    )
    address_col, page_col, bitmap_col = (
        get_unique_column_name(name, df) for name in ("address", "page", "bitmap")
    )
    page_number = floor(col(address_col) / PAGE_BITS)
    bit_offset = col(address_col) % PAGE_BITS

    def with_bit_address(table: DataFrame, value: Column) -> DataFrame:
        return table.withColumn(
            address_col, pmod(xxhash64(value), lit(num_pages * PAGE_BITS))
        )

    # Repartition by page before aggregating, or every task would shuffle its own copy of all pages.
    bits = (
        with_bit_address(keys, keys[0])
        .select(page_number.alias(page_col), address_col)
        .distinct()
        .repartition(page_col)
    )
    bitmaps = materialize(
        bits.groupBy(page_col).agg(bitmap_construct_agg(bit_offset).alias(bitmap_col))
    )

    joined = with_bit_address(df, key).join(
        broadcast(bitmaps), page_number == col(page_col), "left"
    )
    byte_value = conv(
        F.hex(substring(bitmap_col, shiftright(bit_offset, 3).cast("int") + 1, 1)),
        16,
        10,
    ).cast("int")
    is_set = bit_get(byte_value, (bit_offset % 8).cast("int")).eqNullSafe(1)
    return MembershipSplit(
        *(
            joined.filter(condition).drop(address_col, page_col, bitmap_col)
            for condition in (~is_set, is_set)
        )
    )
