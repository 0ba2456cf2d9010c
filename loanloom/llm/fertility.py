"""Quality filtering based on tokenizer fertility.

Public vocabularies are trained on typical prose. Atypical text tokenizes into short tokens or single
bytes, or repeats a small set of tokens. Typical values depend on the language, script and length, so
the accepted ranges (bands) are fitted to the corpus itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    length,
    lit,
    min_by,
    percentile,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from sentencepiece import SentencePieceProcessor

from loanloom.errors import VocabularyError
from loanloom.llm.tasks import map_texts
from loanloom.llm.vocabularies import parse_ranks
from loanloom.llm.words import Words, safe_divide, tally
from loanloom.operators.skew import skew_aware_join
from loanloom.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Unicode scripts with their own bands. All other scripts, and texts without letters, share one group.
SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Han",
    "Hiragana",
    "Katakana",
    "Hangul",
    "Arabic",
    "Hebrew",
    "Greek",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Telugu",
    "Thai",
    "Georgian",
    "Armenian",
    "Ethiopic",
)
# Minimum distance from the quartiles to the lower and upper bounds of each metric's band.
BAND_MARGINS = {
    "chars_per_token": (0.2, 0.5),
    "fallback_share": (math.inf, 0.05),
    "token_entropy": (0.5, math.inf),
}
HISTOGRAM_DECIMALS = 2
# BPE merging is superlinear in word length, so longer words are encoded in parts.
MAX_PART_CHARS = 512
# Pre-tokenization pattern that byte-level vocabularies apply to a word and its leading space before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"

_GROUP_COLUMNS = ["script", "length_class", "lang"]
_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string, "
    + ", ".join(f"{name} array<double>" for name in BAND_MARGINS)
)


@dataclass(frozen=True)
class _SentencePieceTokenizer:
    """SentencePiece tokenizer that falls back to byte tokens for out-of-vocabulary characters."""

    content: bytes

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def is_fallback(self) -> np.ndarray:
        tokens = range(self._model.get_piece_size())
        return np.array(
            [
                self._model.is_byte(token) or self._model.is_unknown(token)
                for token in tokens
            ]
        )

    def encode(self, words: list[str]) -> pa.ListArray:
        return pa.array(self._model.encode(words, num_threads=1), pa.list_(pa.int32()))


@dataclass(frozen=True)
class _TiktokenTokenizer:
    """Byte-level BPE tokenizer. Tokens containing a partial UTF-8 character count as fallback tokens."""

    content: bytes

    @cached_property
    def _tokens(self) -> list[bytes]:
        ranks = parse_ranks(self.content)
        return sorted(ranks, key=ranks.get)

    @cached_property
    def _model(self) -> tiktoken.Encoding:
        ranks = {token: rank for rank, token in enumerate(self._tokens)}
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _starts_word(self) -> np.ndarray:
        return np.array([token.startswith(b" ") for token in self._tokens])

    @cached_property
    def is_fallback(self) -> np.ndarray:
        return np.array(
            [token.decode(errors="ignore").encode() != token for token in self._tokens]
        )

    def encode(self, words: list[str]) -> pa.ListArray:
        tokens = self._model.encode_to_numpy(" ".join(["", *words])).astype(np.int32)
        return pa.ListArray.from_arrays(
            np.append(np.flatnonzero(self._starts_word[tokens]), len(tokens)), tokens
        )


_TOKENIZERS_BY_SUFFIX = {
    ".model": _SentencePieceTokenizer,
    ".tiktoken": _TiktokenTokenizer,
}


def measure_fertility(
    documents: DataFrame, vocabularies: Sequence[Path | str], lang: Column | str
) -> DataFrame:
    """Compute each row's counts, dominant script and three token metrics, with one metric value per vocabulary."""
    paths = [Path(path) for path in vocabularies]
    if not paths or any(path.suffix not in _TOKENIZERS_BY_SUFFIX for path in paths):
        raise VocabularyError(
            f"give at least one vocabulary, and only files of the kinds {list(_TOKENIZERS_BY_SUFFIX)}"
        )
    broadcast_tokenizers = documents.sparkSession.sparkContext.broadcast(
        [_TOKENIZERS_BY_SUFFIX[path.suffix](path.read_bytes()) for path in paths]
    )

    def compute_metrics(texts: list[bytes]) -> list[Sequence]:
        words = Words(texts)
        symbol_counts = [
            len(text) - len(text.translate(None, SYMBOLS)) for text in texts
        ]
        repetition_counts = [*map(_count_duplicate_lines, texts)], words.repeated_words(
            REPEAT_WINDOW
        )
        token_metrics = np.stack(
            list(_compute_token_metrics(words, broadcast_tokenizers.value)), axis=-1
        ).tolist()
        return [
            words.counts,
            words.totals(words.lengths),
            symbol_counts,
            *repetition_counts,
            _detect_dominant_scripts(words),
            *token_metrics,
        ]

    language = coalesce(
        (col(lang) if isinstance(lang, str) else lang).cast("string"), lit("")
    )
    metrics = map_texts(
        documents, compute_metrics, _SCHEMA, ["doc_id", language.alias("lang")]
    )
    num_words = col("n_words")
    num_repeated_words = col("n_repeat_words")
    return metrics.withColumns(
        {
            "base_failed": (num_words < MIN_WORDS)
            | (100 * num_repeated_words > MAX_REPEAT_PERCENT * num_words),
            "length_class": length(F.bin("word_chars")),
        }
    )


def fit_bands(
    metrics: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 20
) -> DataFrame:
    """Fit the accepted band for each metric by script, language and power-of-two length class.

    A band extends ``iqr_multiplier`` interquartile ranges beyond the quartiles of the rows that pass the
    base rules. It requires ``min_documents`` such rows, so each group uses the first population that is
    large enough: the group itself, its script at the same length, its language at the nearest length, its
    script at the nearest length, its script at all lengths, then the whole corpus. Quartiles are computed
    from histograms to avoid collecting a group's rows.
    """
    values = metrics.filter(~col("base_failed")).select(
        *_GROUP_COLUMNS, posexplode(_flatten_metrics())
    )
    rounded = F.round("col.value", HISTOGRAM_DECIMALS).alias("value")
    histograms = values.groupBy(
        *_GROUP_COLUMNS, "pos", "col.name", "col.below", "col.above", rounded
    ).count()
    histograms = histograms.withColumn("classes", col("length_class") * col("count"))

    metric_columns = ["pos", "name", "below", "above"]
    grouping_sets = [
        [*metric_columns, *_GROUP_COLUMNS[:size]]
        for size in range(len(_GROUP_COLUMNS) + 1)
    ]
    quartiles = histograms.groupingSets(
        grouping_sets, *metric_columns, *_GROUP_COLUMNS
    ).agg(
        percentile("value", [0.25, 0.75], col("count")).alias("quartiles"),
        F.sum("count").alias("documents"),
        (F.sum("classes") / F.sum("count")).alias("mean_class"),
    )
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    margin = iqr_multiplier * (q3 - q1)
    low = q1 - greatest(margin, "below")
    high = q3 + greatest(margin, "above")
    band = struct("pos", "name", low.alias("low"), high.alias("high"))
    eligible = quartiles.filter(col("documents") >= min_documents)
    fitted_bands = materialize(
        eligible.groupBy(*_GROUP_COLUMNS, "mean_class").agg(
            sort_array(collect_list(band)).alias("bands")
        )
    )
    return materialize(
        _match_closest_bands(metrics.select(*_GROUP_COLUMNS).distinct(), fitted_bands)
    )


def apply_bands(metrics: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``out_of_band``, listing the metrics outside their band for any vocabulary, and the ``kept`` flag."""

    def get_name_if_outlier(metric: Column, band: Column) -> Column:
        return when(~metric["value"].between(band["low"], band["high"]), metric["name"])

    outlier_names = array_distinct(
        array_compact(zip_with(_flatten_metrics(), "bands", get_name_if_outlier))
    )
    evaluated = skew_aware_join(metrics, bands, _GROUP_COLUMNS, "left").withColumn(
        "out_of_band", coalesce(outlier_names, array())
    )
    passes_rules = ~col("base_failed") & (F.size("out_of_band") == 0)
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        passes_rules.alias("kept"),
        "out_of_band",
        "script",
        *BAND_MARGINS,
    )


def apply_quality_rules(
    documents: DataFrame,
    vocabularies: Sequence[Path | str],
    lang: Column | str = "lang",
    iqr_multiplier: float = 3.0,
    min_documents: int = 20,
) -> DataFrame:
    """Compute metrics for every row, fit bands to the whole corpus and evaluate each row against them.

    Words are split on ASCII whitespace. ``base_failed`` flags texts with fewer than 20 words, or with
    over 30% of their words in repeated 8-word windows. ``kept`` requires passing the base rules and every
    band. Every row has bands unless fewer than ``min_documents`` rows in the corpus pass the base rules.

    Null and empty texts get zeros and fail the base rules. A null language forms its own group.
    Band bounds are inclusive. Duplicate rows all count, null ids are evaluated like any other row,
    extra columns are ignored, and empty input returns no rows. The texts are scanned once.
    """
    metrics = materialize(measure_fertility(documents, vocabularies, lang))
    return apply_bands(metrics, fit_bands(metrics, iqr_multiplier, min_documents))


def _match_closest_bands(groups: DataFrame, fitted_bands: DataFrame) -> DataFrame:
    """Select the closest ``bands`` per group. A null script, length or language in ``fitted_bands`` is a wildcard."""
    lookup = fitted_bands.withColumnsRenamed(
        {"length_class": "of_class", "lang": "of_lang", "script": "of_script"}
    )
    scripts = when(col("of_script").isNull(), lit(["Other", *SCRIPTS])).otherwise(
        array("of_script")
    )
    lookup = lookup.withColumn("script", explode(scripts))
    is_any_lang = col("of_lang").isNull()
    is_any_length = col("of_class").isNull()
    language_matches = groups.join(
        lookup.filter(~is_any_lang).withColumn("lang", col("of_lang")),
        ["script", "lang"],
    )
    candidates = language_matches.unionByName(
        groups.join(broadcast(lookup.filter(is_any_lang)), "script")
    )

    class_diff = col("mean_class") - col("length_class")
    priority = struct(
        col("of_script").isNull(),
        is_any_length,
        class_diff != 0,
        is_any_lang,
        F.abs(class_diff),
        class_diff,
    )

    def adjust_for_length(band: Column) -> Column:
        # Halving a text can reduce its entropy by one bit, so relax the lower bound of bands fitted to longer texts.
        adjustment = when(
            band["name"] == "token_entropy", greatest(class_diff, lit(0))
        ).otherwise(0)
        return band.withField("low", band["low"] - adjustment)

    return candidates.groupBy(*_GROUP_COLUMNS).agg(
        min_by(transform("bands", adjust_for_length), priority).alias("bands")
    )


def _flatten_metrics() -> Column:
    """Flatten the metrics for all vocabularies into one array of structs with the value, name and margins."""

    def attach_metadata(name: str) -> Column:
        metadata = [
            lit(literal).alias(field)
            for field, literal in zip(
                ("name", "below", "above"), (name, *BAND_MARGINS[name])
            )
        ]
        return transform(name, lambda value: struct(value.alias("value"), *metadata))

    return concat(*map(attach_metadata, BAND_MARGINS))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _detect_dominant_scripts(words: Words) -> np.ndarray:
    """Return, for each text, the script whose words account for the most characters."""
    names = np.array(["Other", *SCRIPTS])
    script_ids = np.zeros(len(words.distinct), np.int64)
    unmatched = np.arange(len(words.distinct))
    for script_id, script in enumerate(SCRIPTS, start=1):
        is_match = pc.match_substring_regex(
            words.distinct.take(unmatched), rf"\p{{{script}}}"
        ).to_numpy(False)
        script_ids[unmatched[is_match]] = script_id
        unmatched = unmatched[~is_match]
    bin_indices = words.owners * len(names) + script_ids[words.codes]
    char_counts = np.bincount(
        bin_indices, words.lengths, len(words.counts) * len(names)
    )
    return names[char_counts.reshape(-1, len(names)).argmax(axis=1)]


def _split_long_words(words: Words) -> tuple[list[str], np.ndarray]:
    """Split distinct words into parts of at most ``MAX_PART_CHARS`` characters; return the parts and word offsets."""
    parts = words.distinct.to_numpy(False).tolist()
    lengths = pc.utf8_length(words.distinct).to_numpy()
    for i in np.flatnonzero(lengths > MAX_PART_CHARS)[::-1]:
        parts[i : i + 1] = [
            parts[i][start : start + MAX_PART_CHARS]
            for start in range(0, lengths[i], MAX_PART_CHARS)
        ]
    return parts, np.concatenate([[0], np.cumsum(-(-lengths // MAX_PART_CHARS))])


def _compute_token_metrics(
    words: Words, tokenizers: Sequence[_SentencePieceTokenizer | _TiktokenTokenizer]
) -> Iterator[list[np.ndarray]]:
    """Yield per-text ``BAND_MARGINS`` metrics for each tokenizer. Each distinct word is encoded once, in isolation."""
    char_counts, (parts, word_offsets) = words.totals(words.lengths), _split_long_words(
        words
    )
    for tokenizer in tokenizers:
        part_tokens = tokenizer.encode(parts)
        word_tokens = pa.ListArray.from_arrays(
            part_tokens.offsets.take(word_offsets), part_tokens.values
        ).take(words.codes)
        token_totals = np.diff(word_tokens.offsets.to_numpy()[words.bounds])
        text_indices, tokens, counts = tally(
            np.repeat(np.arange(len(token_totals)), token_totals),
            word_tokens.values.to_numpy(),
        )
        frequencies = counts / token_totals[text_indices]
        token_stats = (tokenizer.is_fallback[tokens], np.log2(1 / frequencies))
        yield [
            safe_divide(char_counts, token_totals),
            *(
                np.bincount(text_indices, frequencies * stat, len(token_totals))
                for stat in token_stats
            ),
        ]
