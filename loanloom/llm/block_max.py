"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (SIGIR 2011).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# A sparse vector as (distinct term ids, positive weights).
Vector = tuple[np.ndarray, np.ndarray]
POSTINGS_BLOCK_SIZE = 128
# Dot products are rounded to this precision so that summation order cannot affect tie-breaking.
DECIMALS = 12


class BlockMaxIndex:
    """Inverted index that splits each posting list into blocks of vectors and stores each block's maximum weight.

    Vectors are sorted by their highest-weighted term, which keeps that term's maximum low in other blocks.
    """

    def __init__(
        self,
        vectors: Sequence[Vector],
        n_terms: int,
        block_size: int = POSTINGS_BLOCK_SIZE,
    ):
        top_terms = {
            i: terms[weights.argmax()]
            for i, (terms, weights) in enumerate(vectors)
            if len(terms)
        }
        self._numbers = np.array(sorted(top_terms, key=top_terms.get), np.int64)
        self._block_size = block_size
        n_blocks = len(self._numbers) // block_size + 1

        sorted_vectors = [vectors[vector_id] for vector_id in self._numbers]
        positions = np.repeat(
            np.arange(len(sorted_vectors)), [len(terms) for terms, _ in sorted_vectors]
        )
        terms = np.concatenate(
            [np.empty(0, np.int64), *(terms for terms, _ in sorted_vectors)]
        )
        weights = np.concatenate(
            [np.empty(0), *(weights for _, weights in sorted_vectors)]
        )
        block_keys = terms * n_blocks + positions // block_size
        order = np.argsort(block_keys, kind="stable")
        self._slots = (positions % block_size)[order]
        self._weights = weights[order]

        lengths = np.bincount(block_keys, minlength=n_terms * n_blocks)
        maxima = np.zeros(n_terms * n_blocks)
        np.maximum.at(maxima, block_keys, weights)
        self._lengths, self._ends, self._maxima = (
            table.reshape(n_terms, n_blocks)
            for table in (lengths, np.cumsum(lengths), maxima)
        )

    def nearest(
        self, query: Vector, k: int, excluded: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and dot products of the top ``k`` vectors that share a term with the query.

        Ties are broken by lowest id. Blocks are scanned in descending order of their upper bound,
        stopping once no remaining block can reach the ``k``-th best score.
        """
        upper_bounds = query[1] @ self._maxima[query[0]]
        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        for block in np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]:
            threshold = top_scores[-1] if len(top_scores) == k else 0.0
            if upper_bounds[block] + 10.0**-DECIMALS < threshold:
                break
            scores = self._score_block(query, block)
            slots = np.flatnonzero((scores > 0) & (scores >= threshold))
            candidate_ids = self._numbers[block * self._block_size + slots]
            top_ids = np.concatenate(
                [top_ids, candidate_ids[candidate_ids != excluded]]
            )
            top_scores = np.concatenate(
                [top_scores, scores[slots[candidate_ids != excluded]]]
            )
            top_indices = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[top_indices]
            top_scores = top_scores[top_indices]
        return top_ids, top_scores

    def _score_block(self, query: Vector, block: int) -> np.ndarray:
        terms, weights = query
        lengths = self._lengths[terms, block]
        postings = np.arange(lengths.sum()) + np.repeat(
            self._ends[terms, block] - np.cumsum(lengths), lengths
        )
        scores = np.bincount(
            self._slots[postings], self._weights[postings] * np.repeat(weights, lengths)
        )
        return scores.round(DECIMALS)
