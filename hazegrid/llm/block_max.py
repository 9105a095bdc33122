"""Batched exact top-k dot product search over a block-max inverted index.

Vectors are assigned sequential IDs and split into blocks. Short posting lists are always scanned. Long ones, which
would dominate query time, are stored per block with each block's maximum weight, giving an upper bound on their score
contribution (Ding and Suel, 2011). Each query scores the block with the highest upper bound first, and then only the
blocks whose bound reaches its current k-th best score.
"""

from typing import NamedTuple

import numpy as np

# Scores are rounded to this many decimals, so that ties do not depend on the order of summation.
_DECIMALS = 10

# A posting list is long if it covers more than this fraction of the vectors, which caps dense storage at 16x its size.
_LONG_LIST_SHARE = 1 / 16

# Approximate number of entries in the score matrix for each batch of queries.
_SCORES_PER_BATCH = 2**20


class SparseRows(NamedTuple):
    """``size`` sparse vectors in COO format: ``rows`` (ascending), ``terms`` and positive ``weights``."""

    size: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def between(self, start: int, end: int) -> "SparseRows":
        """Return the vectors in ``[start, end)``, reindexed from zero."""
        entries = slice(*np.searchsorted(self.rows, [start, end]))
        return SparseRows(
            min(end, self.size) - start,
            self.rows[entries] - start,
            self.terms[entries],
            self.weights[entries],
        )


class BlockMaxIndex:
    """An index of vectors with term IDs below ``num_terms``. Pruning works best when similar vectors are adjacent."""

    def __init__(self, vectors: SparseRows, num_terms: int, block_size: int = 128):
        self.shape = vectors.size // block_size + 1, block_size
        lengths = np.bincount(vectors.terms, minlength=num_terms)
        is_long = lengths > _LONG_LIST_SHARE * np.prod(self.shape)
        in_long_list = is_long[vectors.terms]

        short_postings = np.flatnonzero(~in_long_list)[
            np.argsort(vectors.terms[~in_long_list], kind="stable")
        ]
        self.starts = np.append(0, np.cumsum(lengths * ~is_long))
        self.holders = vectors.rows[short_postings].astype(np.int32)
        self.weights = vectors.weights[short_postings]

        self.long_list = np.where(is_long, is_long.cumsum() - 1, -1)
        self.blocks = np.zeros((self.shape[0], is_long.sum(), block_size))
        block_ids, offsets = np.divmod(vectors.rows[in_long_list], block_size)
        self.blocks[block_ids, self.long_list[vectors.terms[in_long_list]], offsets] = (
            vectors.weights[in_long_list]
        )
        self.maxima = self.blocks.max(axis=2)

    def nearest(
        self, queries: SparseRows, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query IDs, vector IDs, scores) for each query's top ``k`` vectors that share a term with it.

        Results are sorted by query, then by descending score. Ties are broken by lowest vector ID.
        """
        batch_size = _SCORES_PER_BATCH // np.prod(self.shape) + 1
        results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for start in range(0, queries.size, batch_size):
            query_ids, *matches = self._nearest(
                queries.between(start, start + batch_size), k
            )
            results.append((query_ids + start, *matches))
        return tuple(map(np.concatenate, zip(*results)))

    def open_block(self, block_id: int, long_weights: np.ndarray) -> np.ndarray:
        """Return the long posting lists' contribution to a block's scores for the given query weights."""
        return long_weights @ self.blocks[block_id]

    def _nearest(
        self, queries: SparseRows, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = self._short_list_scores(queries)
        list_ids = self.long_list[queries.terms]
        long_weights = np.zeros((queries.size, self.maxima.shape[1]))
        long_weights[queries.rows[list_ids >= 0], list_ids[list_ids >= 0]] = (
            queries.weights[list_ids >= 0]
        )
        upper_bounds = scores.max(axis=2) + long_weights @ self.maxima.T

        def score_blocks(mask: np.ndarray) -> np.ndarray:
            """Finish scoring the selected blocks in place and return a lower bound on each query's k-th best score."""
            for block_id in np.flatnonzero(mask.any(axis=0)):
                scores[mask[:, block_id], block_id] += self.open_block(
                    block_id, long_weights[mask[:, block_id]]
                )
            kth = -min(k, scores[0].size)
            return (
                np.partition(scores.reshape(queries.size, -1), kth)[:, kth, None]
                - 10**-_DECIMALS
            )

        is_best_block = np.arange(self.shape[0]) == upper_bounds.argmax(axis=1)[:, None]
        thresholds = score_blocks(
            (upper_bounds >= score_blocks(is_best_block))
            & (upper_bounds > 0)
            & ~is_best_block
        )
        flat_scores = scores.reshape(queries.size, -1)
        query_ids, vector_ids = np.nonzero(flat_scores > np.maximum(thresholds, 0))
        rounded_scores = flat_scores[query_ids, vector_ids].round(_DECIMALS)
        top_k = np.lexsort((vector_ids, -rounded_scores, query_ids))[
            np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
        ]
        return query_ids[top_k], vector_ids[top_k], rounded_scores[top_k]

    def _short_list_scores(self, queries: SparseRows) -> np.ndarray:
        """Return partial scores from the short posting lists, with shape (queries, blocks, block size)."""
        scores = np.zeros((queries.size, np.prod(self.shape)))
        for query_id, query_scores in enumerate(scores):
            *_, terms, weights = queries.between(query_id, query_id + 1)
            ends = self.starts[terms + 1]
            lengths = ends - self.starts[terms]
            postings = np.repeat(ends - lengths.cumsum(), lengths) + np.arange(
                lengths.sum()
            )
            query_scores[:] = np.bincount(
                self.holders[postings],
                np.repeat(weights, lengths) * self.weights[postings],
                len(query_scores),
            )
        return scores.reshape(queries.size, *self.shape)
