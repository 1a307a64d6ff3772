"""Block-max WAND (Ding and Suel, SIGIR 2011) with a fixed threshold, run within a single task.

Each query term has a cursor on its posting list. The per-term maximum impacts determine the
*pivot*, the first entry that could reach the threshold. The maximum impacts of the posting blocks
around the pivot then either rule out all entries up to the end of a block, or the pivot is fully
scored. These steps are vectorized across all queries in a batch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

POSTINGS_PER_BLOCK = 32


class Hits(NamedTuple):
    query: np.ndarray
    entry: np.ndarray
    score: np.ndarray


class InvertedIndex:
    """An index over postings, given as parallel arrays of ``terms``, ``entries`` and ``impacts``.

    Terms are arbitrary integers and entries are zero-based ids. Impacts are integers so that bounds
    and scores are exact regardless of summation order.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_size: int = POSTINGS_PER_BLOCK,
    ):
        vocabulary, term_ids = np.unique(terms, return_inverse=True)
        self._terms = pd.Index(vocabulary)
        # Each posting list ends with a sentinel past the last entry, where exhausted cursors stop.
        self._end = int(entries.max(initial=0)) + 1
        sentinel_keys = self._key(np.arange(len(vocabulary)), self._end)
        keys = np.concatenate([self._key(term_ids, entries), sentinel_keys])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = np.concatenate([impacts, np.zeros_like(sentinel_keys)])[order]
        term_ids, self._entries = np.divmod(self._keys, self._end + 1)

        self._first = np.searchsorted(term_ids, np.arange(len(vocabulary)))
        self._term_max = np.maximum.reduceat(self._impacts, self._first)
        block_starts = np.flatnonzero(
            (np.arange(len(keys)) - self._first[term_ids]) % block_size == 0
        )
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_last = np.maximum.reduceat(self._keys, block_starts)

    def numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return the internal id of each term, or -1 if the term is not in the index."""
        return self._terms.get_indexer(terms)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: int
    ) -> Hits:
        """Return the entries whose impacts sum to at least ``threshold`` over a query's terms.

        Queries are given as parallel arrays of query ids and internal term ids. Duplicate terms
        within a query count once.
        """
        pairs = np.sort(query_ids.astype(np.int64) * len(self._terms) + term_ids)
        query_ids, terms = np.divmod(pairs[_find_run_starts(pairs)], len(self._terms))
        cursors = self._first[terms]
        hit_batches = [Hits(query_ids[:0], query_ids[:0], query_ids[:0])]
        while len(query_ids):
            # Drop queries whose remaining terms cannot reach the threshold.
            query_starts = _find_run_starts(query_ids)
            can_match = (
                np.add.reduceat(self._term_max[terms], query_starts) >= threshold
            )
            active = np.flatnonzero(
                np.repeat(can_match, np.diff(query_starts, append=len(query_ids)))
            )
            active = active[
                np.argsort(
                    self._key(query_ids[active], self._entries[cursors[active]]),
                    kind="stable",
                )
            ]
            query_ids = query_ids[active]
            terms = terms[active]
            cursors, hits = self._step(query_ids, terms, cursors[active], threshold)
            hit_batches.append(hits)
            has_next = self._entries[cursors] < self._end
            query_ids = query_ids[has_next]
            terms = terms[has_next]
            cursors = cursors[has_next]
        return Hits(*map(np.concatenate, zip(*hit_batches)))

    def _step(
        self,
        query_ids: np.ndarray,
        term_ids: np.ndarray,
        cursors: np.ndarray,
        threshold: int,
    ) -> tuple[np.ndarray, Hits]:
        """Score or skip one pivot per query. Cursors must be sorted by query and entry."""
        entries = self._entries[cursors]
        upper_bounds = self._term_max[term_ids]
        query_starts = _find_run_starts(query_ids)
        query_idx = np.repeat(
            np.arange(len(query_starts)), np.diff(query_starts, append=len(query_ids))
        )
        cumulative_bounds = np.cumsum(upper_bounds)
        pivots = entries[
            np.searchsorted(
                cumulative_bounds,
                (cumulative_bounds - upper_bounds)[query_starts] + threshold,
            )
        ]

        up_to_pivot = entries <= pivots[query_idx]
        next_entries = np.minimum.reduceat(
            np.where(up_to_pivot, self._end, entries), query_starts
        )
        term_ids = term_ids[up_to_pivot]
        query_idx = query_idx[up_to_pivot]
        prefix_starts = _find_run_starts(query_idx)
        pivot_keys = self._key(term_ids, pivots[query_idx])
        blocks = np.searchsorted(self._block_last, pivot_keys)
        is_candidate = (
            np.add.reduceat(self._block_max[blocks], prefix_starts) >= threshold
        )

        to_score = np.flatnonzero(is_candidate[query_idx])
        postings = np.searchsorted(self._keys, pivot_keys[to_score])
        impacts = np.where(
            self._keys[postings] == pivot_keys[to_score], self._impacts[postings], 0
        )
        scores = np.zeros(len(query_starts), np.int64)
        np.add.at(scores, query_idx[to_score], impacts)
        is_hit = scores >= threshold

        block_ends = np.minimum.reduceat(
            self._block_last[blocks] % (self._end + 1), prefix_starts
        )
        targets = np.where(
            is_candidate, pivots + 1, np.minimum(block_ends + 1, next_entries)
        )
        cursors[up_to_pivot] = np.searchsorted(
            self._keys, self._key(term_ids, targets[query_idx])
        )
        return cursors, Hits(
            query_ids[query_starts][is_hit], pivots[is_hit], scores[is_hit]
        )

    def _key(self, prefix: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        return prefix * (self._end + 1) + entry


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.diff(values, prepend=values[:1] - 1))
