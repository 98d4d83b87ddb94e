"""Exact cosine nearest-neighbour search with a block-max inverted index (Ding and Suel, 2011).

Indexed vectors are grouped into blocks, and each term's posting list is split into runs at block
boundaries. Each run stores its maximum weight, which gives an upper bound on the score of any
vector in the block. Search scores blocks in descending order of upper bound and prunes those whose
bound is below the current k-th best cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from receiptlens.llm.batches import changes, ranges

BLOCK_SIZE = 32

# Compare similarities at this precision so that floating-point error can't break ties.
_DECIMALS = 9
# Approximate total number of posting runs and block bounds per batch of queries.
_MAX_WORK_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class SparseRows:
    """CSR vectors. Row ``i`` has the ``terms`` and ``weights`` at ``bounds[i]:bounds[i+1]``."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def rows(self) -> np.ndarray:
        """The row index of each entry in ``terms``."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select ``rows`` by index, in the given order."""
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        idx = ranges(self.bounds[rows], lengths)
        return SparseRows(
            self.terms[idx], self.weights[idx], np.append(0, lengths.cumsum())
        )

    def normalised(self) -> "SparseRows":
        """Return the rows scaled to unit L2 norm."""
        rows = self.rows
        norms = np.sqrt(np.bincount(rows, self.weights**2))
        return SparseRows(self.terms, self.weights / norms[rows], self.bounds)


class Neighbours(NamedTuple):
    """Pairs of a ``query`` and an indexed ``row``, sorted by query, then descending ``cosine``."""

    query: np.ndarray
    row: np.ndarray
    cosine: np.ndarray

    @classmethod
    def joined(cls, *parts: "Neighbours") -> "Neighbours":
        """Concatenate ``parts`` in order."""
        empty = np.empty(0, int), np.empty(0, int), np.empty(0)
        return cls(*map(np.concatenate, zip(empty, *parts)))

    @property
    def rank(self) -> np.ndarray:
        """The zero-based rank of each neighbour within its query, nearest first."""
        return np.arange(len(self.query)) - np.searchsorted(self.query, self.query)

    def where(self, selector: np.ndarray) -> "Neighbours":
        """Select pairs by boolean mask or index array."""
        return Neighbours(*(column[selector] for column in self))

    def first(self, k: int) -> "Neighbours":
        """Return the top ``k`` neighbours of each query."""
        return self.where(self.rank < k)


class BlockMaxIndex:
    """An inverted index of unit ``vectors`` with positive weights and term ids below ``n_terms``.

    Terms that can never match may be omitted from vectors and queries. Upper bounds are tightest
    when similar vectors are adjacent.
    """

    def __init__(self, vectors: SparseRows, n_terms: int):
        term_order = np.argsort(vectors.terms, kind="stable")
        terms = vectors.terms[term_order]
        self._weights = vectors.weights[term_order]
        blocks, slots = np.divmod(vectors.rows[term_order], BLOCK_SIZE)
        run_starts = np.flatnonzero(changes(terms, blocks))
        self._slots = slots.astype(np.uint8)
        self._run_bounds = np.append(run_starts, len(terms))
        self._run_block = blocks[run_starts].astype(np.int32)
        self._run_max = np.maximum.reduceat(self._weights, run_starts)
        self._term_runs = np.searchsorted(terms[run_starts], np.arange(n_terms + 1))
        self._blocks = -(-len(vectors) // BLOCK_SIZE)

    def search(self, queries: SparseRows, k: int) -> Neighbours:
        """Return the top ``k`` rows sharing a term with each unit query; ties go to lower rows."""
        results = []
        for start, end in self._lots(queries):
            nearest = self._search(queries.take(np.arange(start, end)), k)
            results.append(nearest._replace(query=nearest.query + start))
        return Neighbours.joined(*results)

    def _lots(self, queries: SparseRows) -> Iterator[tuple[int, int]]:
        run_counts = np.bincount(
            queries.rows, self._runs_of(queries.terms), len(queries)
        )
        work = np.cumsum(run_counts + self._blocks)
        return pairwise(
            [*np.flatnonzero(changes(work // _MAX_WORK_PER_BATCH)), len(queries)]
        )

    def _runs_of(self, terms: np.ndarray) -> np.ndarray:
        return self._term_runs[terms + 1] - self._term_runs[terms]

    def _search(self, queries: SparseRows, k: int) -> Neighbours:
        """Score (query, block) cells by descending bound, doubling the rank cutoff each pass."""
        run_counts = self._runs_of(queries.terms)
        shape = (len(queries), self._blocks)
        runs = ranges(self._term_runs[queries.terms], run_counts)
        weights = np.repeat(queries.weights, run_counts)
        cells = (
            np.repeat(queries.rows, run_counts) * self._blocks + self._run_block[runs]
        )
        upper_bounds = np.bincount(
            cells, weights * self._run_max[runs], shape[0] * shape[1]
        )
        cell_ranks = np.argsort(np.argsort(-upper_bounds.reshape(shape))).ravel()

        top_k = Neighbours.joined()
        thresholds = np.zeros(len(queries))
        cutoff = 2
        while len(cells):
            active = cell_ranks[cells] < cutoff
            scored = self._score(cells[active], runs[active], weights[active])
            top_k = Neighbours.joined(
                top_k, scored.where(scored.cosine >= thresholds[scored.query])
            )
            top_k = top_k.where(
                np.lexsort((top_k.row, -top_k.cosine, top_k.query))
            ).first(k)
            kth_best = top_k.where(top_k.rank == k - 1)
            thresholds[kth_best.query] = kth_best.cosine
            keep = ~active & (
                upper_bounds[cells] + 10.0**-_DECIMALS
                >= thresholds[cells // self._blocks]
            )
            cells = cells[keep]
            runs = runs[keep]
            weights = weights[keep]
            cutoff = 2 * cutoff
        return top_k

    def _score(
        self, cells: np.ndarray, runs: np.ndarray, weights: np.ndarray
    ) -> Neighbours:
        """Compute cosine similarities for ``cells`` from the postings of all their runs."""
        unique_cells, cell_idx = np.unique(cells, return_inverse=True)
        lengths = self._run_bounds[runs + 1] - self._run_bounds[runs]
        postings = ranges(self._run_bounds[runs], lengths)
        score_idx = np.repeat(cell_idx * BLOCK_SIZE, lengths) + self._slots[postings]
        cosines = np.bincount(
            score_idx, np.repeat(weights, lengths) * self._weights[postings]
        )
        hits = np.flatnonzero(cosines)
        query, block = np.divmod(unique_cells[hits // BLOCK_SIZE], self._blocks)
        return Neighbours(
            query,
            block * BLOCK_SIZE + hits % BLOCK_SIZE,
            cosines[hits].round(_DECIMALS),
        )
