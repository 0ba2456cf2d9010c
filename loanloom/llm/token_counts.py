"""Count greedy WordPiece tokens in time linear in the text length.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (EMNLP 2021), but each failure
link stores the number of popped tokens instead of the tokens themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.llm.tasks import map_texts
from loanloom.llm.vocabularies import WordPieces
from loanloom.llm.words import Words

UNKNOWN = -1
_NOWHERE, _BETWEEN_PIECES, _WORD_START = -1, 0, 1


class LongestMatchAutomaton:
    """Byte-level trie with separate roots for word-initial and continuation pieces.

    When a node has no transition for the next byte, part of the greedy tokenization so far is final.
    ``popped`` holds the number of finalized pieces, and ``failure`` the node for the remaining suffix.
    """

    def __init__(self, pieces: WordPieces):
        tokens = {(_WORD_START, piece) for piece in pieces.initial}
        tokens |= {(_BETWEEN_PIECES, piece) for piece in pieces.continuing}
        prefixes = {
            (root, piece[:end])
            for root, piece in tokens
            for end in range(1, len(piece) + 1)
        }
        nodes = {
            (_BETWEEN_PIECES, b""): _BETWEEN_PIECES,
            (_WORD_START, b""): _WORD_START,
        }
        self.arcs: dict[int, int] = {}
        self.failure = [
            _NOWHERE,
            _BETWEEN_PIECES if b"" in pieces.initial else _NOWHERE,
        ]
        self.popped = [0, 1]
        for root, prefix in sorted(prefixes, key=lambda entry: (len(entry[1]), entry)):
            parent = nodes[root, prefix[:-1]]
            byte = prefix[-1]
            failure, popped = (
                (_BETWEEN_PIECES, 1)
                if (root, prefix) in tokens
                else self._link(parent, byte)
            )
            nodes[root, prefix] = self.arcs[parent << 8 | byte] = len(self.failure)
            self.failure.append(failure)
            self.popped.append(popped)

    def _link(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links from ``node`` until ``byte`` matches. Return the next node and popped piece count."""
        popped = 0
        while self.failure[node] != _NOWHERE:
            popped += self.popped[node]
            node = self.failure[node]
            if next_node := self.arcs.get(node << 8 | byte):
                return next_node, popped
        return _NOWHERE, 0

    def count(self, word: bytes) -> int:
        """Return a word's longest-match-first piece count, or ``UNKNOWN`` if it cannot be tokenized."""
        arcs, node, n_pieces = self.arcs, _WORD_START, 0
        for byte in word:
            if next_node := arcs.get(node << 8 | byte):
                node = next_node
                continue
            node, popped = self._link(node, byte)
            if node == _NOWHERE:
                return UNKNOWN
            n_pieces += popped
        while node > _BETWEEN_PIECES:
            n_pieces += self.popped[node]
            node = self.failure[node]
        return UNKNOWN if node == _NOWHERE else n_pieces


def count_tokens(documents: DataFrame, pieces: WordPieces) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row, in one pass over the texts.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized
    counts as one unknown token. Null or empty texts get zero counts. Duplicate rows and null ids are
    counted like any other row, other columns are ignored, and empty input returns no rows.
    """
    broadcast_automaton = documents.sparkSession.sparkContext.broadcast(
        LongestMatchAutomaton(pieces)
    )

    def count_batch(texts: list[bytes]) -> tuple[np.ndarray, ...]:
        words = Words(texts)
        word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        counts = np.fromiter(
            map(broadcast_automaton.value.count, word_bytes), np.int64, len(word_bytes)
        )[words.codes]
        is_unknown = counts == UNKNOWN
        return (
            words.counts,
            words.totals(np.where(is_unknown, 1, counts)),
            words.totals(is_unknown),
        )

    return map_texts(
        documents,
        count_batch,
        "n_words long, n_tokens long, n_unknown long",
        ["doc_id"],
    )
