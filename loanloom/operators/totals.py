"""Client totals: the per-client loan aggregates from which all features are derived.

A loan's recency weight is its ``rn`` divided by the client's maximum ``rn``. That divisor cancels in
every share, so plain sums are enough and no join back to the loans is needed. Sums are also additive
across batches, which the incremental and streaming jobs rely on.

Each totals row contains ``id`` and:

- ``loan_rows``, ``rn_max``, ``rn_sum`` and ``rn_square_sum``;
- ``filled_cells``: the number of non-null values in the vocabulary's attributes;
- ``mean_sum``, ``median_sum`` and ``std_sum``: sums of the per-loan payment statistics, with
  ``mean_rows`` and ``std_rows`` counting the loans for which they are defined;
- ``term_rn_sums`` and ``term_rows``: the sum of ``rn`` and the loan count for each term, indexed
  by vocabulary slot.

Sums of ``rn`` are doubles: they are exact up to 2**53 and cannot overflow on a pooled account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    expr,
    flatten,
    sort_array,
    struct,
)

from loanloom.functions.sql import array_of, quoted, sum_of, without_codegen
from loanloom.layout import STANDARD_LAYOUT, HistoryLayout
from loanloom.operators.encoding import WORD_BITS, packed_indicators_sql
from loanloom.operators.row_stats import with_row_stats
from loanloom.operators.skew import split_hot_keys
from loanloom.operators.vocabulary import Vocabulary
from loanloom.session import choose_task_count

BASE_AGGREGATES = {
    "loan_rows": "count(*)",
    "rn_max": "max(rn)",
    "rn_sum": "sum(recency)",
    "rn_square_sum": "sum(recency * recency)",
    "filled_cells": "sum(_filled_cells)",
    "mean_sum": "sum(row_mean)",
    "median_sum": "sum(row_median)",
    "std_sum": "sum(row_std)",
    "mean_rows": "count(row_mean)",
    "std_rows": "count(row_std)",
}
TERM_TOTAL_COLUMNS = ("term_rn_sums", "term_rows")

# A lane is half a word: the low bits hold a loan count and the high bits hold the signed sum of rn.
LANE_BITS = WORD_BITS // 2
COUNT_BITS = 10
LANE_OVERFLOW_CONDITION = f"count(*) >= {2**COUNT_BITS} OR sum(abs(double(rn))) >= {2 ** (LANE_BITS - COUNT_BITS - 1)}"
# The query plan for lane aggregation grows with the vocabulary, unlike the plan for bit-chunk aggregation.
MAX_LANE_SLOTS = 1_000
# Below this many loans, compiling the larger plan costs more time than it saves.
MIN_LANE_ROWS = 2_000_000
# Larger chunks mean fewer rows to group, but the JVM takes much longer to compile the generated code.
BITS_PER_CHUNK = WORD_BITS // 4
# (min, max) loans per write task: enough to avoid small files, but not too many for one task to aggregate and write.
LOANS_PER_WRITER = (50_000, 2_000_000)


def compute_client_totals(
    history: DataFrame, vocabulary: Vocabulary, layout: HistoryLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Aggregate the loan history into one row of totals per client."""
    return unpack_totals(compute_packed_totals(history, vocabulary, layout), vocabulary)


def compute_packed_totals(
    history: DataFrame, vocabulary: Vocabulary, layout: HistoryLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Compute client totals in a packed format for sorting, joining or storage. Decode with ``unpack_totals``.

    For large histories, non-hot clients have ``lanes`` instead of the two term arrays, at about a quarter of the size.

    Each loan is shuffled once, as its payment statistics and a few words of bit-packed indicators.
    For hot clients, only partial sums are shuffled.
    """
    loans = layout.loans(history)
    attribute_cols = [name for name in vocabulary.attributes if name in loans.columns]
    payment_cols = [name for name in layout.payments(loans) if name in attribute_cols]
    # Pack the attributes first to avoid copying them in every step of the row statistics.
    encoded_df = loans.selectExpr(
        "id",
        "rn",
        *map(quoted, payment_cols),
        f"{sum_of(f'int({quoted(name)} IS NOT NULL)' for name in attribute_cols)} AS _filled_cells",
        f"{without_codegen(packed_indicators_sql(loans, vocabulary))} AS _words",
    )
    packed_df = with_row_stats(encoded_df, payment_cols).selectExpr(
        "id",
        "rn",
        "row_mean",
        "row_median",
        "row_std",
        "_filled_cells",
        "_words AS words",
    )
    split = split_hot_keys(packed_df, "id", LANE_OVERFLOW_CONDITION).colocate()
    slots = len(vocabulary)
    use_lanes = (
        split.census.is_complete
        and slots <= MAX_LANE_SLOTS
        and split.census.rows >= MIN_LANE_ROWS
    )
    totals = (_sum_in_lanes if use_lanes else _sum_in_bit_chunks)(split.ordinary, slots)
    if split.hot is None:
        return totals
    return totals.unionByName(
        split.shuffled(_sum_in_bit_chunks(split.hot, slots)), allowMissingColumns=True
    )


def unpack_totals(totals: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``lanes`` from ``compute_packed_totals`` into the two term arrays, preserving any joined columns."""
    if "lanes" not in totals.columns:
        return totals
    rn_sum_exprs, count_exprs = [], []
    for slot in range(len(vocabulary)):
        word_index, is_upper, bit = _get_lane_position(slot)
        lane_pair = f"get(lanes, {word_index * LANE_BITS + bit})"
        # A negative lower lane borrows from the upper lane; rounding corrects for the borrow.
        lane = (
            f"shiftright({lane_pair} + {2 ** (LANE_BITS - 1)}L, {LANE_BITS})"
            if is_upper
            else lane_pair
        )
        rn_sum_exprs.append(
            f"double(shiftright(shiftleft({lane}, {64 - LANE_BITS}), {64 - LANE_BITS + COUNT_BITS}))"
        )
        count_exprs.append(f"{lane} & {2**COUNT_BITS - 1}L")
    term_arrays = zip(
        TERM_TOTAL_COLUMNS,
        (array_of(rn_sum_exprs, "double"), array_of(count_exprs, "bigint")),
        strict=True,
    )
    unpacked_cols = {
        name: coalesce(name, expr(without_codegen(array_sql)))
        for name, array_sql in term_arrays
    }
    return totals.withColumns(unpacked_cols).drop("lanes")


def _get_lane_position(slot: int) -> tuple[int, int, int]:
    """Return a slot's word index, lane (0 for lower, 1 for upper) and bit offset within that lane."""
    word_index, bit_offset = divmod(slot, WORD_BITS)
    return word_index, *divmod(bit_offset, LANE_BITS)


def _sum_in_lanes(packed: DataFrame, slots: int) -> DataFrame:
    """Aggregate in one grouping, packing both totals of two terms into each sum. No client may overflow a lane."""
    word_exprs, sum_exprs = {}, {}
    for word_index, _, bit in map(_get_lane_position, range(slots)):
        name = f"sum_{word_index}_{bit}"
        word_exprs[word_index] = (
            f"coalesce(get(words, {word_index}), 0L) AS word_{word_index}"
        )
        sum_exprs[name] = (
            f"sum((shiftright(word_{word_index}, {bit}) & {2**LANE_BITS + 1}L) * step) AS {name}"
        )
    increment_sql = f"coalesce(rn, 0L) * {2**COUNT_BITS} + 1 AS step"
    client_totals = (
        packed.selectExpr(
            "*",
            "coalesce(double(rn), 0D) AS recency",
            increment_sql,
            *word_exprs.values(),
        )
        .groupBy("id")
        .agg(
            *map(expr, sum_exprs.values()),
            *(expr(agg_sql).alias(name) for name, agg_sql in BASE_AGGREGATES.items()),
        )
    )
    null_arrays = (
        "CAST(NULL AS array<double>) AS term_rn_sums",
        "CAST(NULL AS array<bigint>) AS term_rows",
    )
    return client_totals.selectExpr(
        "id",
        *null_arrays,
        *BASE_AGGREGATES,
        f"{without_codegen(array_of(sum_exprs, 'bigint'))} AS lanes",
    )


def _sum_in_bit_chunks(packed: DataFrame, slots: int) -> DataFrame:
    """Aggregate by client and bit chunk, then concatenate the chunks in order. Each chunk repeats the base aggregates."""
    bit_exprs = [f"(shiftright(word, {bit}) & 1)" for bit in range(BITS_PER_CHUNK)]
    # Non-nullable inputs avoid null-check branches in the generated aggregation code.
    chunk_totals = (
        packed.selectExpr(
            "*",
            "coalesce(double(rn), 0D) AS recency",
            "posexplode_outer(words) AS (word_no, whole)",
        )
        .selectExpr(
            "*", f"explode(sequence(0, {WORD_BITS - 1}, {BITS_PER_CHUNK})) AS first_bit"
        )
        .selectExpr("*", "shiftright(coalesce(whole, 0L), first_bit) AS word")
        .groupBy("id", "word_no", "first_bit")
        .agg(
            expr(
                array_of((f"sum({bit} * recency)" for bit in bit_exprs), "double")
            ).alias("term_rn_sums"),
            expr(array_of((f"sum({bit})" for bit in bit_exprs), "bigint")).alias(
                "term_rows"
            ),
            *(expr(agg_sql).alias(name) for name, agg_sql in BASE_AGGREGATES.items()),
        )
    )
    sorted_chunks = sort_array(
        collect_list(struct("word_no", "first_bit", *TERM_TOTAL_COLUMNS))
    )
    client_totals = chunk_totals.groupBy("id").agg(
        sorted_chunks.alias("words"),
        *(F.max(name).alias(name) for name in BASE_AGGREGATES),
    )
    term_arrays = (
        F.slice(flatten(f"words.{name}"), 1, slots).alias(name)
        for name in TERM_TOTAL_COLUMNS
    )
    return client_totals.select("id", *term_arrays, *BASE_AGGREGATES)


def writing_tasks(history: DataFrame) -> int | None:
    """Return the task count for aggregating and writing totals in one stage, or None if the files would be too small."""
    spark = history.sparkSession
    num_loans = history.count()
    saturates_cores = (
        num_loans >= LOANS_PER_WRITER[0] * spark.sparkContext.defaultParallelism
    )
    return (
        choose_task_count(spark, num_loans, *LOANS_PER_WRITER)
        if saturates_cores
        else None
    )


def merge_totals(new_totals: DataFrame, stored_totals: DataFrame) -> DataFrame:
    """Merge ``stored_totals`` into ``new_totals``, returning only the clients in ``new_totals``.

    Extra columns in ``new_totals`` are also summed. Arrays stored with a smaller vocabulary are
    treated as 0 in the missing slots.
    """

    def build_merge_sql(name: str) -> str:
        new_col = f"newer.{name}"
        stored_col = f"stored.{name}"
        if name == "rn_max":
            return f"greatest({new_col}, {stored_col})"
        if name in TERM_TOTAL_COLUMNS:
            return f"coalesce(zip_with({new_col}, {stored_col}, (own, earlier) -> own + coalesce(earlier, 0)), {new_col})"
        return f"coalesce({new_col} + {stored_col}, {new_col}, {stored_col})"

    # Totals are far larger in memory than on disk, so force a sort-merge join to prevent an automatic broadcast.
    joined_df = new_totals.alias("newer").join(
        stored_totals.alias("stored").hint("merge"), "id", "left"
    )
    return joined_df.selectExpr(
        "id",
        *(
            f"{build_merge_sql(name)} AS {name}"
            for name in new_totals.columns
            if name != "id"
        ),
    )
