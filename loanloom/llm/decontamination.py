"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

A benchmark window is a set of shingles, each at a known offset. A passage that contains ``needed`` of its
``n`` shingles must contain at least one of any ``n - needed + 1`` of them, so only that many of the rarest
are joined (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008).

The length filter is applied during the corpus scan. A size-bounded bitmap flags shingles that may be in
the benchmark, and only passages with enough of them are emitted. Clean text is never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from loanloom.llm.joins import row_key, anti_join_by_key
from loanloom.llm.tasks import map_texts
from loanloom.llm.words import NORMALIZATION_TABLE, Words
from loanloom.operators.skew import skew_aware_join
from loanloom.sources.scratch import materialize

# The bitmap allocates 64 bits per shingle, capped at 2**28 bits. A denser bitmap gives more false positives.
SPARE_ADDRESS_BITS = 6
MAX_ADDRESS_BITS = 28
# Long runs of benchmark text are split into overlapping passages with at most this many window starts.
STARTS_PER_PASSAGE = 32


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter.
    It matches a document span of equal length that has at least a ``containment`` fraction of its shingles
    at the same offsets; 1 requires an exact match. A document is contaminated if matches cover at least
    ``hit_percent`` of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment: float = 1.0
    hit_percent: int = 5

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "windows and shingles need a word, and the containment must be above 0 and at most 1"
            )

    def shape(self, length: int) -> tuple[int, int, int]:
        """Return the shingle size, shingle count and minimum matching shingles for a ``length``-word window."""
        shingle_size = min(self.shingle_words, length)
        num_shingles = length - shingle_size + 1
        return (
            shingle_size,
            num_shingles,
            max(1, math.ceil(round(self.containment * num_shingles, 9))),
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` for each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. ``n_hit`` counts the words covered by any match, ``spans``
    gives their positions (zero-based, end-exclusive), and ``item_ids`` lists the matched items, sorted.

    Null and empty texts have no words: such documents are clean, and such items never match. Items with
    a null id count as hits but are not listed, and duplicate items are listed once. The threshold is
    inclusive. Duplicate documents and null ids are evaluated like any other row, extra columns are
    ignored, and an empty benchmark leaves all documents clean.
    """
    scanned, hits = _search_documents(documents, benchmark, rule)
    return skew_aware_join(
        scanned.select("key", "n_words"), hits.drop("n_words"), ["key"], "left"
    ).select(
        "key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    _, hits = _search_documents(documents, benchmark, rule)
    return anti_join_by_key(
        documents, row_key(), materialize(hits.filter("contaminated").select("key"))
    )


def _search_documents(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, DataFrame]:
    """Return the word count and candidate passages per row, and the aggregated hits per matched row key."""
    windows = materialize(_build_benchmark_windows(benchmark, rule))
    window_lengths = [
        row.length for row in windows.select("length").distinct().collect()
    ]
    shingle_sizes = sorted({rule.shape(length)[0] for length in window_lengths})
    broadcast_bitmap = documents.sparkSession.sparkContext.broadcast(
        _build_shingle_bitmap(windows, shingle_sizes)
    )

    def scan_texts(texts: list[bytes]) -> tuple:
        words = Words(text.translate(NORMALIZATION_TABLE) for text in texts)
        return words.counts, _find_candidate_passages(
            words, broadcast_bitmap.value, rule, window_lengths
        )

    schema = "n_words long, passages array<struct<first int, words array<string>>>"
    scanned = materialize(
        map_texts(documents, scan_texts, schema, [row_key().alias("key")])
    )
    passages = scanned.select("key", "n_words", inline("passages"))
    passages_with_size = passages.withColumn(
        "size", explode(lit(shingle_sizes).cast("array<int>"))
    )
    shingles = passages_with_size.select(
        *passages.columns, posexplode(_shingles("words")).alias("position", "shingle")
    )

    candidates = skew_aware_join(
        shingles, materialize(_select_prefix_shingles(windows, shingles)), ["shingle"]
    )
    return scanned, materialize(
        _merge_occurrences(_verify_candidates(candidates), rule)
    )


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each distinct ``window`` with its ``items``, ``length`` and shingle parameters from ``rule.shape``."""

    def tokenize(texts: list[bytes]) -> list[list]:
        return [[text.translate(NORMALIZATION_TABLE).split() for text in texts]]

    items = map_texts(benchmark, tokenize, "words array<string>", ["item_id"]).filter(
        F.size("words") > 0
    )
    starts = sequence(lit(1), greatest(F.size("words") - rule.window_words + 1, lit(1)))
    window = explode(
        transform(starts, lambda start: F.slice("words", start, rule.window_words))
    )
    windows = items.select("item_id", window.alias("window")).groupBy("window")
    shingle_params = lit(
        [list(rule.shape(length)) for length in range(1, rule.window_words + 1)]
    )[F.size("window") - 1]
    return windows.agg(sort_array(collect_set("item_id")).alias("items")).withColumns(
        {
            "length": F.size("window"),
            "size": shingle_params[0],
            "shingles": shingle_params[1],
            "needed": shingle_params[2],
        }
    )


def _shingles(words: Column | str) -> Column:
    """Build space-joined word shingles, taking the shingle size from the ``size`` column."""
    starts = sequence(lit(1), F.size(words) - col("size") + 1)
    shingles = transform(
        starts, lambda start: array_join(F.slice(words, start, col("size")), " ")
    )
    return when(F.size(words) >= col("size"), shingles)


@dataclass(frozen=True)
class _Bitmap:
    """Approximate membership bitmap indexed by the top ``address_bits`` bits of a shingle hash."""

    address_bits: int
    octets: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        addresses = (hashes >> np.uint64(64 - self.address_bits)).view(np.int64)
        return self.octets[addresses >> 3] >> (addresses & 7).astype(np.uint8) & 1


def _build_shingle_bitmap(windows: DataFrame, shingle_sizes: list[int]) -> _Bitmap:
    def hash_shingles(texts: list[bytes]) -> list[np.ndarray]:
        words = Words(texts)
        hashes = [
            words.window_hashes(size)[words.bounds[:-1][words.counts == size]]
            for size in shingle_sizes
        ]
        return [np.unique(np.concatenate(hashes)).view(np.int64)]

    num_shingles = windows.agg(F.sum("shingles")).first()[0] or 0
    address_bits = min(num_shingles.bit_length() + SPARE_ADDRESS_BITS, MAX_ADDRESS_BITS)
    hashes = map_texts(
        windows.select(explode(_shingles("window")).alias("text")),
        hash_shingles,
        "hash long",
    )
    addresses = hashes.select(
        shiftrightunsigned("hash", 64 - address_bits).alias("address")
    )
    by_cell = addresses.groupBy(shiftright("address", 6).alias("cell"))
    nonzero_cells = by_cell.agg(
        expr("bit_or(shiftleft(1L, int(address % 64)))").alias("bits")
    ).toArrow()
    cells = np.zeros(1 << (address_bits - 6), "<i8")
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return _Bitmap(address_bits, cells.view(np.uint8))


def _find_candidate_passages(
    words: Words, bitmap: _Bitmap, rule: ContaminationRule, window_lengths: list[int]
) -> list[list]:
    """Return each text's passages with enough bitmap hits to match a window of one of ``window_lengths``."""
    max_lengths = np.zeros(len(words.codes), np.int32)
    cumulative_hits = {}
    for length in sorted(window_lengths):
        size, num_shingles, min_matches = rule.shape(length)
        if size not in cumulative_hits:
            cumulative_hits[size] = np.concatenate(
                [
                    [0],
                    np.cumsum(
                        bitmap.may_hold(words.window_hashes(size)), dtype=np.int64
                    ),
                ]
            )
        starts = np.flatnonzero(
            cumulative_hits[size][num_shingles:] - cumulative_hits[size][:-num_shingles]
            >= min_matches
        )
        max_lengths[starts[words.remaining[starts] >= length]] = length

    spans: dict[tuple[int, int], list[int]] = {}
    starts = np.flatnonzero(max_lengths)
    for start, text_idx in zip(
        starts.tolist(), words.owners[starts].tolist(), strict=True
    ):
        span = spans.setdefault(
            (text_idx, (start - words.bounds[text_idx]) // STARTS_PER_PASSAGE),
            [start, start],
        )
        span[1] = max(span[1], start + max_lengths[start])
    passages: list[list] = [[] for _ in words.counts]
    for (text_idx, _), (start, end) in spans.items():
        passages[text_idx].append(
            (
                start - words.bounds[text_idx],
                words.distinct.take(words.codes[start:end]).to_pylist(),
            )
        )
    return passages


def _select_prefix_shingles(windows: DataFrame, shingles: DataFrame) -> DataFrame:
    """Select each window's rarest shingles with their ``offset``. Any match must contain at least one of them."""
    frequencies = materialize(shingles.groupBy("shingle").count())
    window_shingles = windows.select(
        "window", posexplode(_shingles("window")).alias("offset", "shingle")
    )
    entry = struct(coalesce("count", lit(0)).alias("frequency"), "shingle", "offset")
    with_frequencies = skew_aware_join(
        window_shingles, frequencies, ["shingle"], "left"
    )
    sorted_shingles = with_frequencies.groupBy("window").agg(
        sort_array(collect_list(entry)).alias("by_rarity")
    )
    prefix = F.slice("by_rarity", 1, col("shingles") - col("needed") + 1)
    return (
        windows.join(sorted_shingles, "window")
        .select(*windows.columns, inline(prefix))
        .filter(col("frequency") > 0)
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Align windows on the joined shingle and keep those that fit the passage and meet the containment threshold."""
    start = col("position") - col("offset")
    in_bounds = (start >= 0) & (start + col("length") <= F.size("words"))
    aligned = candidates.withColumn(
        "aligned", when(in_bounds, F.slice("words", start + 1, col("length")))
    )
    shingle_matches = zip_with(
        _shingles("aligned"),
        _shingles("window"),
        lambda actual, expected: actual == expected,
    )
    verified = aligned.filter(
        in_bounds
        & (
            F.size(F.filter(shingle_matches, lambda is_match: is_match))
            >= col("needed")
        )
    )
    doc_offset = col("first") + start
    return verified.select(
        "key",
        "n_words",
        "items",
        doc_offset.alias("start"),
        (doc_offset + col("length")).alias("end"),
    )


def _merge_occurrences(occurrences: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Merge each document's matches into spans by sorting starts and ends independently and splitting at gaps."""
    aggregated = occurrences.groupBy("key", "n_words").agg(
        collect_set(struct("start", "end")).alias("found"),
        sort_array(array_distinct(flatten(collect_set("items")))).alias("item_ids"),
    )
    sorted_bounds = aggregated.withColumns(
        {"starts": sort_array("found.start"), "ends": sort_array("found.end")}
    )
    starts = F.filter(
        "starts", lambda start, i: coalesce(start > get("ends", i - 1), lit(True))
    )
    ends = F.filter(
        "ends", lambda end, i: coalesce(end < get("starts", i + 1), lit(True))
    )
    merged = sorted_bounds.withColumn(
        "spans", arrays_zip(starts.alias("start"), ends.alias("end"))
    )
    covered_words = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    hits = merged.select(
        "key", "n_words", "item_ids", "spans", covered_words.alias("n_hit")
    )
    return hits.withColumn(
        "contaminated", 100 * col("n_hit") >= rule.hit_percent * col("n_words")
    )
