"""Byte-level BPE encoding and decoding of a corpus, using the automaton from ``bpe_automaton``."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from loanloom.errors import VocabularyError
from loanloom.llm.bpe_automaton import MergeAutomaton, compile_merges
from loanloom.llm.bpe_words import character_kinds, to_code_points, find_word_starts
from loanloom.llm.tasks import map_texts
from loanloom.llm.vocabularies import token_to_bytes
from loanloom.sources.library import ship_library


@dataclass(frozen=True)
class BytePairCodec:
    """A compiled tokenizer, consisting of a merge automaton, a character class table and special tokens."""

    automaton: MergeAutomaton
    kinds: np.ndarray
    special_tokens: dict[str, int]

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text to token ids. Each distinct word is run through the automaton only once."""
        words, word_offsets = self.split(texts)
        encoded = words.dictionary_encode()
        special_idx = pc.index_in(
            encoded.dictionary, pa.array(list(self.special_tokens), pa.large_binary())
        )
        special_ids = pa.array(
            [[token_id] for token_id in self.special_tokens.values()],
            pa.list_(pa.int32()),
        )
        ids = pc.coalesce(
            special_ids.take(special_idx), self.automaton.encode(encoded.dictionary)
        ).take(encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        raw_texts = (
            self.automaton.spell(row.values) for row in token_ids.fill_null([])
        )
        return pa.array(
            [text.decode(errors="replace").encode() for text in raw_texts], pa.string()
        )

    def split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts into a flat word array and per-text offsets into it. A special token is one word."""
        decoded = [text.decode() for text in texts]
        bounds = np.cumsum([0, *map(len, decoded)])
        pattern = re.compile(
            "|".join(map(re.escape, sorted(self.special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        special_spans = [
            bounds[i] + match.span()
            for i, text in enumerate(decoded)
            for match in pattern.finditer(text)
        ]

        code_points = to_code_points("".join(decoded))
        is_start = find_word_starts(
            code_points,
            self.kinds[code_points],
            np.concatenate([bounds, *special_spans]),
        )
        for start, end in special_spans:
            is_start[start + 1 : end] = False

        content = b"".join(texts)
        starts = np.flatnonzero(is_start)
        byte_offsets = np.flatnonzero(
            np.frombuffer(content + b" ", np.uint8) & 0xC0 != 0x80
        )
        buffers = [None, pa.py_buffer(byte_offsets[starts]), pa.py_buffer(content)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(starts) - 1, buffers
        ), np.searchsorted(starts, bounds)


def read_codec(path: Path | str) -> BytePairCodec:
    """Compile a byte-level BPE tokenizer from its JSON file. Truncation and padding settings are ignored."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    options += [
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(options)
    ):
        raise VocabularyError(f"{path} is not a plain byte-level BPE tokenizer")

    vocab = model["vocab"]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    id_to_bytes = {
        token_id: token_to_bytes(token)
        for token, token_id in vocab.items()
        if token not in special_tokens
    }
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in special_tokens.items()
    }
    labels = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    return BytePairCodec(
        compile_merges(labels, merges), character_kinds(), special_tokens
    )


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize the documents in a single pass, returning ``doc_id`` and the ``token_ids`` array for each row.

    Null or empty text yields no tokens, and long text is never truncated. Duplicate rows and null ids are
    encoded like any other row. Other columns are ignored, and empty input yields an empty result.
    """
    codec_bc = docs.sparkSession.sparkContext.broadcast(codec)
    return map_texts(
        docs,
        lambda texts: [codec_bc.value.encode(texts)],
        "token_ids array<int>",
        ["doc_id"],
    )


def decode(token_ids: Column | str, codec: BytePairCodec) -> Column:
    """Decode an array column of token ids to text, including special tokens.

    Null ids, unknown ids and null arrays decode to an empty string. Invalid UTF-8 bytes become U+FFFD.
    """
    spark = SparkSession.active()
    ship_library(spark)
    codec_bc = spark.sparkContext.broadcast(codec)

    @arrow_udf("string")
    def decode_batch(batch: pa.Array) -> pa.Array:
        return codec_bc.value.decode(batch)

    return decode_batch(token_ids)


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single pass, using one Python worker per task instead of two.

    Returns ``doc_id``, ``token_ids``, the ``decoded`` text, and ``packed_ids``: the ids serialized as
    little-endian uint32, the format used in token files. Edge cases are handled as in ``encode``.
    """
    codec_bc = docs.sparkSession.sparkContext.broadcast(codec)

    def round_trip_batch(texts: list[bytes]) -> tuple:
        ids = codec_bc.value.encode(texts)
        return (
            ids,
            codec_bc.value.decode(ids),
            [row.values.to_numpy().astype("<u4").tobytes() for row in ids],
        )

    return map_texts(
        docs,
        round_trip_batch,
        "token_ids array<int>, decoded string, packed_ids binary",
        ["doc_id"],
    )
