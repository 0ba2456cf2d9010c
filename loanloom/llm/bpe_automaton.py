"""Compile BPE merges into a deterministic finite automaton (DFA) over tokens.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(CIAA 2024). The automaton accepts exactly the token sequences that the merges can produce, so each
word matches exactly one accepted path, which is its encoding.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from loanloom.errors import VocabularyError

Merge = tuple[int, int, int]
# Sentinel token id. As an index it selects the last entry of each per-token table, the start-of-word state.
_NO_TOKEN = -1
# Break-even point: one vectorized step costs about as much as this many scalar steps.
MIN_VECTORIZED_WORDS = 24


class MergeAutomaton:
    """A DFA transition table (one column per token, one row per state) and a trie of the arc ``labels``.

    All arcs for a token lead to the same state, whose row is ``targets[token]``. Rows are run-length
    encoded: each lists the ``columns`` at which its arcs alternately stop and resume.
    """

    def __init__(
        self,
        labels: Sequence[bytes],
        columns: dict[int, int],
        targets: dict[int, array],
    ):
        self._labels = pa.array([*labels, b""], pa.binary())
        tokens = range(len(labels) + 1)
        self._lengths = np.array([*map(len, labels), 0])
        self._columns = np.array([columns.get(token, 0) for token in tokens])
        self._rows = np.array(tokens) * len(tokens)
        self._runs = np.concatenate(
            [
                self._rows[token] + np.array(targets[token], int)
                for token in sorted(targets)
            ]
        )

        label_to_token = {labels[token]: token for token in targets}
        nodes = {b"": 0}
        arcs = []
        longest_match = [_NO_TOKEN]
        for prefix in (
            label[:end] for label in label_to_token for end in range(1, len(label) + 1)
        ):
            if prefix not in nodes:
                parent, nodes[prefix] = nodes[prefix[:-1]], len(nodes)
                arcs.append(parent << 8 | prefix[-1])
                longest_match.append(label_to_token.get(prefix, longest_match[parent]))
        self._trie = pd.Index(arcs)
        self._longest = np.array(longest_match)
        self._shorter = np.array(
            [*(longest_match[nodes.get(label[:-1], 0)] for label in labels), _NO_TOKEN]
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode each of the binary ``words`` as the tokens on its accepted path, vectorized across words.

        Each word greedily takes the longest label with an arc from its current state. If there is none, it
        backtracks one token and tries a shorter one. Each prefix also has only one accepted path, so no dead
        end is visited twice and the runtime is linear in word length. The last few words use a scalar loop.
        """
        offsets = np.concatenate([[0], np.cumsum(pc.binary_length(words).to_numpy())])
        longest_match = self._longest_labels(
            np.frombuffer(b"".join(words.to_numpy(zero_copy_only=False)), np.uint8)
        )
        token_ending_at = np.full(len(longest_match), _NO_TOKEN, np.int32)
        start, end = offsets[:-1], offsets[1:]
        position, token = start, longest_match[start]
        while np.count_nonzero(active := position < end) >= MIN_VECTORIZED_WORDS:
            start, end, position, token = (
                values[active] for values in (start, end, position, token)
            )
            prev_token = np.where(
                position == start, _NO_TOKEN, token_ending_at[position]
            )
            backtrack = token == _NO_TOKEN
            token_end = position + self._lengths[token]
            advance = ~backtrack & (token_end <= end) & self._has_arc(prev_token, token)
            token_ending_at[position[backtrack]] = _NO_TOKEN
            token_ending_at[token_end[advance]] = token[advance]
            position = np.where(
                advance, token_end, position - backtrack * self._lengths[prev_token]
            )
            token = np.where(
                advance,
                longest_match[position],
                self._shorter[np.where(backtrack, prev_token, token)],
            )
        for state in np.column_stack([start, end, position, token])[active].tolist():
            self._finish_word(
                memoryview(longest_match), memoryview(token_ending_at), *state
            )
        on_path = token_ending_at != _NO_TOKEN
        return pa.ListArray.from_arrays(
            np.cumsum(on_path)[offsets], token_ending_at[on_path]
        )

    def spell(self, token_ids: pa.Array) -> bytes:
        """Decode token ids to bytes by concatenating their labels. Null and unknown ids are skipped."""
        tokens = token_ids.fill_null(_NO_TOKEN).to_numpy()
        empty_label_id = len(self._labels) - 1
        labels = self._labels.take(
            np.where((tokens < 0) | (tokens > empty_label_id), empty_label_id, tokens)
        )
        return pc.binary_join(pa.ListArray.from_arrays([0, len(labels)], labels), b"")[
            0
        ].as_py()

    def _finish_word(
        self,
        longest_match: memoryview,
        token_ending_at: memoryview,
        start: int,
        end: int,
        position: int,
        token: int,
    ) -> None:
        """Finish encoding one word in a scalar loop, resuming with candidate ``token`` at ``position``."""
        tables = (self._lengths, self._shorter, self._rows, self._columns, self._runs)
        lengths, shorter_match, rows, columns, runs = map(memoryview, tables)
        while position < end:
            prev = _NO_TOKEN if position == start else token_ending_at[position]
            token_end = position + lengths[token]
            if token == _NO_TOKEN:
                token_ending_at[position] = _NO_TOKEN
                position = position - lengths[prev]
                token = shorter_match[prev]
            elif (
                token_end <= end
                and bisect_right(runs, rows[prev] + columns[token]) % 2 == 0
            ):
                token_ending_at[token_end] = token
                position = token_end
                token = longest_match[token_end]
            else:
                token = shorter_match[token]

    def _has_arc(self, prev_token: np.ndarray, token: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(
                self._runs, self._rows[prev_token] + self._columns[token], "right"
            )
            % 2
            == 0
        )

    def _longest_labels(self, data: np.ndarray) -> np.ndarray:
        """Return the longest matching token at each byte position, followed by a trailing ``_NO_TOKEN``."""
        deepest_node = np.zeros(len(data) + 1, int)
        starts, depth = np.arange(len(data)), 0
        while len(starts := starts[starts + depth < len(data)]):
            children = (
                self._trie.get_indexer(deepest_node[starts] << 8 | data[starts + depth])
                + 1
            )
            starts, depth = starts[children > 0], depth + 1
            deepest_node[starts] = children[children > 0]
        return self._longest[deepest_node]


def compile_merges(labels: Sequence[bytes], merges: Sequence[Merge]) -> MergeAutomaton:
    """Build the automaton by applying each (left, right, merged) token merge in priority order.

    The automaton starts as a single state with a self-loop for every byte. Each merge adds a ``merged`` arc
    parallel to every ``left right`` path. It then redirects ``left`` to a copy of its target state without
    the ``right`` arc, so the unmerged pair is no longer accepted. Merges with no such path are skipped.
    """
    byte_tokens = [token for token, label in enumerate(labels) if len(label) == 1]
    if len(byte_tokens) != 256:
        raise VocabularyError(
            "a byte-level vocabulary needs exactly one token for every byte"
        )
    columns, widths = _order_columns(byte_tokens, merges)
    targets = dict.fromkeys(byte_tokens, array("i"))
    for (left, right, merged), width in zip(merges, widths, strict=True):
        if (
            left in targets
            and right in targets
            and bisect_right(targets[left], columns[right]) % 2 == 0
        ):
            targets[merged] = targets[right]
            targets[left] = _remove_arcs(
                targets[left], columns[right], columns[right] + width
            )
    return MergeAutomaton(labels, {token: columns[token] for token in targets}, targets)


def _order_columns(
    byte_tokens: list[int], merges: Sequence[Merge]
) -> tuple[dict[int, int], list[int]]:
    """Order the columns so each merge updates one contiguous range, and return them with each range's width.

    A merged token has an arc wherever its left token had one at merge time. Removing ``right`` therefore
    also removes every token that later merges build by appending to it. These descendants are placed
    directly after it, latest merge first.
    """
    known_tokens = set(byte_tokens)
    for left, right, merged in merges:
        if merged in known_tokens or not known_tokens.issuperset((left, right)):
            raise VocabularyError(
                "each merge must make a new token from two earlier ones"
            )
        known_tokens.add(merged)
    subtree_sizes = dict.fromkeys(known_tokens, 1)
    offsets = {}
    widths = []
    for left, right, merged in reversed(merges):
        offsets[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        widths.append(subtree_sizes[right])
    columns, next_column = {}, 0
    for token in byte_tokens:
        columns[token], next_column = next_column, next_column + subtree_sizes[token]
    for left, _, merged in merges:
        columns[merged] = columns[left] + offsets[merged]
    return columns, widths[::-1]


def _remove_arcs(row: array, start: int, end: int) -> array:
    lo = bisect_left(row, start)
    hi = bisect_right(row, end)
    boundaries = [
        boundary for boundary, index in ((start, lo), (end, hi)) if index % 2 == 0
    ]
    return row[:lo] + array("i", boundaries) + row[hi:]
