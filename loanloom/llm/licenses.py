"""License scanning with MinHash LSH over text windows, using only Spark's built-in functions.

Templates are split into segments of ``s`` shingles, and texts into windows of ``2 s`` shingles with a
stride of ``s``, so any copy of a segment falls entirely within one window. This gives a lower bound on
their Jaccard similarity, which determines the number of bands. A band collision makes a template a
candidate, which is then verified by its exact shingle containment in the text.

Shingles that appear in no template are filtered out of the windows. This can only raise the similarity
of a true match, and it means ordinary text produces no windows to hash or shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    get,
    inline,
    lag,
    least,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from loanloom.llm.joins import row_key
from loanloom.llm.license_templates import standard_templates
from loanloom.llm.tasks import sanitized_text
from loanloom.operators.skew import skew_aware_join, broadcast_if_small
from loanloom.sources.scratch import materialize

# Segment lengths in shingles. Each template uses the longest one that does not exceed its own length.
SEGMENT_SHINGLES = (1, 4, 16)
WORD_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class LicenseSettings:
    """Settings for license matching with shingles of ``shingle_words`` words.

    A template matches a text that contains at least ``min_containment`` of its distinct shingles. A passage with
    that fraction of the shingles in their original positions is missed with probability at most ``miss_probability``.
    """

    shingle_words: int = 3
    min_containment: float = 0.8
    miss_probability: float = 1e-6
    rows_per_band: int = 2

    def __post_init__(self):
        if not (0.5 < self.min_containment <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the containment must be above 0.5 and at most 1, the probability between 0 and 1"
            )

    @property
    def segment_overlap(self) -> float:
        """Lower bound on the containment of a match's best segment, since a shingle is in at most two segments."""
        return round(2 * self.min_containment - 1, 9)

    @property
    def bands(self) -> int:
        """Number of bands needed for the best segment to collide with a window otherwise full of unrelated shingles."""
        similarity = self.segment_overlap / (3 - self.segment_overlap)
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-(similarity**self.rows_per_band))
        )


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame | None = None,
    settings: LicenseSettings = LicenseSettings(),
) -> DataFrame:
    """Scan for license notices, and return ``doc_id``, ``licenses`` and ``matches`` for every row.

    ``templates`` defaults to ``standard_templates`` and has the same schema. Words are lowercased runs of
    letters and digits. ``matches`` lists every verified template's ``license``, ``containment`` and the
    word span from its first shared shingle to its last (``start`` is zero-based, ``end`` is exclusive).
    Licenses in a family are worded alike, so when several match the same passage, ``licenses`` keeps
    only the best, ranked by containment in that passage and then by the number of shared shingles.

    Tied licenses are all listed. A null or empty text has no matches, and a template with a null
    license or fewer words than a shingle never matches. Duplicate rows and null ids are scanned like any
    other row, extra columns are ignored, and empty input returns no rows.
    """
    templates = (
        standard_templates(documents.sparkSession) if templates is None else templates
    )
    template_key = struct(
        "license",
        coalesce("family", "license").alias("family"),
        xxhash64("text").alias("wording"),
    )
    valid_templates = templates.filter(col("license").isNotNull())
    known = materialize(
        _shingle_texts(
            valid_templates, template_key.alias("template"), settings
        ).distinct()
    ).filter(F.size("shingles") > 0)

    vocabulary = materialize(
        known.select(explode("shingles").alias("shingle")).distinct()
    )
    shingled_docs = _shingle_texts(documents, row_key().alias("key"), settings)
    doc_shingles = shingled_docs.select(
        "key", posexplode_outer("shingles").alias("position", "shingle")
    )
    hits = materialize(
        doc_shingles.join(broadcast_if_small(vocabulary), "shingle", "left_semi")
    )

    matches = materialize(
        _verify_candidates(
            materialize(_retrieve_candidates(hits, known, settings)),
            hits,
            known,
            settings,
        )
    )
    row_keys = materialize(documents.select(row_key().alias("key")))
    return skew_aware_join(
        row_keys, materialize(_summarise_matches(matches, settings)), ["key"], "left"
    ).select(
        "key.doc_id",
        *(coalesce(name, array()).alias(name) for name in ("licenses", "matches")),
    )


def _shingle_texts(
    df: DataFrame, key_col: Column, settings: LicenseSettings
) -> DataFrame:
    """Return ``key_col`` and ``shingles``, the ordered shingle hashes of each text."""
    tokenized = df.select(
        key_col,
        regexp_extract_all(lower(sanitized_text()), lit(WORD_PATTERN), 0).alias(
            "words"
        ),
    )
    shingle_size = settings.shingle_words
    starts = sequence(lit(0), F.size("words") - shingle_size)
    hashes = transform(
        starts,
        lambda start: xxhash64(
            *(get("words", start + offset) for offset in range(shingle_size))
        ),
    )
    return tokenized.select(
        tokenized.columns[0],
        when(F.size("words") >= shingle_size, hashes).alias("shingles"),
    )


def _explode_lsh_bands(settings: LicenseSettings) -> Column:
    """Generate one row per LSH band of ``members``, hashing the ``scale``, the band id and its MinHash values."""

    def min_hash(band_id: Column, row: int) -> Column:
        return array_min(
            transform("members", lambda shingle: xxhash64(band_id, lit(row), shingle))
        )

    def hash_band(band_id: Column) -> Column:
        return xxhash64(
            "scale",
            band_id,
            *(min_hash(band_id, row) for row in range(settings.rows_per_band)),
        )

    return explode(transform(sequence(lit(1), lit(settings.bands)), hash_band)).alias(
        "band"
    )


def _build_template_segments(known: DataFrame) -> DataFrame:
    """Split each template's shingles into segments (``members``), shifting the last back to end with the template."""
    length, scale = F.size("shingles"), col("scale")
    eligible_scales = F.filter(lit(list(SEGMENT_SHINGLES)), lambda size: size <= length)
    with_scale = known.withColumn("scale", array_max(eligible_scales))
    with_start = with_scale.withColumn(
        "start", explode(sequence(lit(0), length - 1, scale))
    )
    members = F.slice("shingles", least("start", length - scale) + 1, scale)
    return with_start.select("template", scale, members.alias("members"))


def _build_document_windows(hits: DataFrame, settings: LicenseSettings) -> DataFrame:
    """Collect each document's hits into sliding windows (``members``), keeping those with enough hits for a match."""
    with_scale = hits.withColumn("scale", explode(lit(list(SEGMENT_SHINGLES))))
    window_id = floor(col("position") / col("scale"))
    with_window = with_scale.withColumn(
        "window", explode(array(window_id - 1, window_id))
    )
    windows = with_window.groupBy("key", "scale", "window").agg(
        sort_array(collect_set("shingle")).alias("members"), count("*").alias("filled")
    )
    eligible_windows = windows.filter(
        col("filled") >= settings.segment_overlap * col("scale")
    )
    return eligible_windows.select(
        "key", "scale", "members", xxhash64("scale", "members").alias("content")
    )


def _retrieve_candidates(
    hits: DataFrame, known: DataFrame, settings: LicenseSettings
) -> DataFrame:
    """Return the (``key``, ``template``) pairs that share a band. Windows are deduplicated so each is hashed once."""
    windows = materialize(_build_document_windows(hits, settings))
    template_bands = materialize(
        _build_template_segments(known)
        .select("template", _explode_lsh_bands(settings))
        .distinct()
    )
    window_bands = (
        windows.drop("key").distinct().select("content", _explode_lsh_bands(settings))
    )
    collisions = (
        window_bands.join(broadcast_if_small(template_bands), "band")
        .select("content", "template")
        .distinct()
    )
    candidates = skew_aware_join(
        windows.select("key", "content"), materialize(collisions), ["content"]
    )
    return candidates.select("key", "template").distinct()


def _verify_candidates(
    candidates: DataFrame, hits: DataFrame, known: DataFrame, settings: LicenseSettings
) -> DataFrame:
    """Keep the candidates whose exact shingle containment reaches ``min_containment``.

    The ``hits`` column holds each shared shingle's text ``position`` and its ``first`` and ``last`` template positions.
    """
    size = F.size(array_distinct("shingles")).alias("size")
    exploded = known.select(
        "template", size, posexplode("shingles").alias("place", "shingle")
    )
    position_aggs = F.min("place").alias("first"), F.max("place").alias("last")
    template_shingles = materialize(
        exploded.groupBy("template", "size", "shingle").agg(*position_aggs)
    )
    shared_shingles = skew_aware_join(
        skew_aware_join(hits, candidates, ["key"]),
        template_shingles,
        ["template", "shingle"],
    )
    matches = shared_shingles.groupBy("key", "template", "size").agg(
        F.size(collect_set("shingle")).alias("shared"),
        F.min("position").alias("start"),
        (F.max("position") + settings.shingle_words).alias("end"),
        collect_set(struct("position", "shingle", "first", "last")).alias("hits"),
    )
    with_containment = matches.withColumn("containment", col("shared") / col("size"))
    return with_containment.filter(col("containment") >= settings.min_containment)


def _assign_passages(matches: DataFrame, settings: LicenseSettings) -> DataFrame:
    """Return each ``position`` that supports a match, with its ``passage`` number and that passage's ``rank``.

    A passage ends when the text jumps backward in the template, or after a gap longer than the template.
    A match is supported by every complete passage, one that reaches ``min_containment`` on its own. If
    there is none, all its partial passages count as one, which ranks below any complete passage.
    """
    match_window = Window.partitionBy("key", "template")
    ordered_window = match_window.orderBy("position")
    jumps_backward = col("last") <= lag("first").over(ordered_window)
    exceeds_max_gap = (
        col("position") - lag("position").over(ordered_window)
        > col("size") + settings.shingle_words
    )
    hits = matches.repartition("key").select(
        "key", "template", "size", "shared", inline("hits")
    )
    with_passage = hits.withColumn(
        "is_new", jumps_backward | exceeds_max_gap
    ).withColumn("passage", count_if("is_new").over(ordered_window))
    passages = with_passage.groupBy("key", "template", "size", "shared", "passage").agg(
        F.size(collect_set("shingle")).alias("own"),
        collect_list("position").alias("positions"),
    )

    is_complete = col("own") / col("size") >= settings.min_containment
    n_shared = when(is_complete, col("own")).otherwise(col("shared"))
    supporting_passages = passages.withColumn(
        "has_whole", F.max(is_complete).over(match_window)
    ).filter(is_complete | ~col("has_whole"))
    return supporting_passages.select(
        "key",
        "template",
        when(is_complete, col("passage")).alias("passage"),
        struct(is_complete, n_shared / col("size"), n_shared).alias("rank"),
        explode("positions").alias("position"),
    )


def _summarise_matches(matches: DataFrame, settings: LicenseSettings) -> DataFrame:
    """For each ``key``, return sorted ``matches`` and the ``licenses`` ranked first in their family for some passage."""
    family_window = Window.partitionBy("key", "template.family", "position")
    ranked = _assign_passages(matches, settings).withColumn(
        "is_best", col("rank") == F.max("rank").over(family_window)
    )
    best_passages = (
        ranked.groupBy("key", "template", "passage")
        .agg(bool_and("is_best").alias("is_best"))
        .filter("is_best")
    )
    licenses = best_passages.groupBy("key").agg(
        sort_array(collect_set("template.license")).alias("licenses")
    )

    match = struct("template.license", "containment", "start", "end")
    return licenses.join(
        matches.groupBy("key").agg(sort_array(collect_list(match)).alias("matches")),
        "key",
    )
