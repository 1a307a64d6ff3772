"""Letter frequency vectors and a task-local trie for finding words at edit distance one.

A word's vector counts its letters in each of a few letter groups. A single edit removes at most one
letter and adds at most one, so the vectors of words one edit apart differ by a *surplus* of at most
one and a *deficit* of at most one.

Anagrams share a vector and can be numerous. However, an edit also leaves one half of the word
unchanged, so the trie has a final level below the counts that indexes every word twice: once by the
hash of each half.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HEAD, TAIL = SIDES = (0, 1)

# A path has one byte per letter group, then four for the half's hash. Counts wrap around after 255.
_HALF_BYTES = 4
_PAIR_BATCH_SIZE = 1 << 20


class WordBatch:
    """A batch of encoded words. ``letter_groups`` maps each code point to its letter group."""

    def __init__(self, words: pa.Array, letter_groups: np.ndarray):
        self.codes = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
        )
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.intp)
        self.ends = self.lengths.cumsum()
        self.starts = self.ends - self.lengths

        n_groups = int(letter_groups.max()) + 1
        word_idx = np.arange(len(words)).repeat(self.lengths)
        bins = word_idx + letter_groups.take(self.codes) * np.intp(len(words))
        counts = np.bincount(bins, minlength=n_groups * len(words))
        self.counts = counts.reshape(n_groups, -1).astype(np.uint8)

        # halves[k, side] is the hash that half would have in a matching word k characters shorter.
        offsets = np.arange(len(self.codes)) - self.starts[word_idx]
        head_sums, tail_sums = (
            self._sums(positions)
            for positions in (offsets, self.lengths[word_idx] - 1 - offsets)
        )
        lengths = np.maximum(self.lengths - np.array([[0], [1]]), 0)
        head_hashes = head_sums[self.starts + lengths // 2] - head_sums[self.starts]
        tail_hashes = tail_sums[self.ends] - tail_sums[self.ends - (lengths + 1) // 2]
        tagged_hashes = [head_hashes >> 33 << 1 | HEAD, tail_hashes >> 33 << 1 | TAIL]
        self.halves = np.stack(tagged_hashes, axis=1, dtype=np.int64)

    def __len__(self) -> int:
        return len(self.lengths)

    def paths(self, side: int) -> pa.Array:
        """Return each word's root-to-leaf path for ``side``, as bytes that sort in trie order."""
        half_bytes = (
            self.halves[0, side].astype(">u4").view(np.uint8).reshape(-1, _HALF_BYTES)
        )
        matrix = np.hstack([self.counts.T, half_bytes])
        arrow_type = pa.binary(matrix.shape[1])
        buffers = [None, pa.py_buffer(matrix.tobytes())]
        return pa.Array.from_buffers(arrow_type, len(matrix), buffers).cast(pa.binary())

    def _sums(self, positions: np.ndarray) -> np.ndarray:
        hashes = (positions.astype(np.uint64) << 21 | self.codes) * np.uint64(
            0x9E3779B97F4A7C15
        )
        hashes = (hashes ^ hashes >> 32) * np.uint64(0xBF58476D1CE4E5B9)
        return np.concatenate([np.zeros(1, np.uint64), hashes.cumsum()])


class MatchRanges(NamedTuple):
    """Trie search results: for each ``query``, the path indices in ``[start, stop)``."""

    query: np.ndarray
    start: np.ndarray
    stop: np.ndarray


class Trie:
    """An array-backed trie built from sorted ``paths``.

    Each level is a sorted array of nodes, keyed by parent index and node label.
    """

    def __init__(self, paths: pa.Array, n_groups: int):
        matrix = np.frombuffer(b"".join(paths.to_pylist()), np.uint8)
        matrix = matrix.reshape(len(paths), n_groups + _HALF_BYTES)
        half_hashes = matrix[:, n_groups:].copy().view(">u4").ravel()
        self.sides = half_hashes & 1
        self._levels = []
        parents = np.zeros(len(paths), np.int64)
        for labels in (*matrix.T[:n_groups], half_hashes):
            keys = parents << 32 | labels
            is_new_node = np.diff(keys, prepend=-1) > 0
            node_starts = np.flatnonzero(is_new_node)
            parents = is_new_node.cumsum() - 1
            sentinel = np.iinfo(np.int64).max
            self._levels.append(
                (
                    np.append(keys[node_starts], sentinel),
                    np.append(node_starts, len(paths)),
                )
            )

    def search(self, queries: WordBatch, with_dead_ends: bool = False) -> MatchRanges:
        """Find the leaves within each query's edit budget by a vectorised depth-first search.

        A deficit is only allowed after a surplus. The opposite order is the same pair of words
        with their roles swapped, and is found by the other word's search.

        With ``with_dead_ends``, each branch missing from the trie is also returned, as an empty
        range at its insertion point.
        """
        n_groups = len(queries.counts)
        all_queries = np.arange(len(queries))
        # Each stack entry holds a level, the active queries, their parent nodes and the budget used.
        stack = [(0, all_queries, np.zeros_like(all_queries), 0)]
        ranges = [(all_queries[:0],) * 3]
        while stack:
            level, query_idx, node_idx, cost = stack.pop()
            if level == n_groups:
                branches = [
                    (half_hashes.take(query_idx), cost)
                    for half_hashes in queries.halves[cost % 2]
                ]
            else:
                count = queries.counts[level].take(query_idx)
                branches = [
                    (count, cost),
                    *[(count - 1, 1), (count + 1, 2)][cost : cost + 1],
                ]
            keys, node_starts = self._levels[level]
            for label, branch_cost in branches:
                search_keys = node_idx << 32 | label
                child_idx = keys.searchsorted(search_keys)
                exists = keys.take(child_idx) == search_keys
                if with_dead_ends:
                    ranges.append(
                        (
                            query_idx[~exists],
                            *[node_starts.take(child_idx[~exists])] * 2,
                        )
                    )
                if not len(child_idx := child_idx[exists]):
                    continue
                if level == n_groups:
                    ranges.append(
                        (
                            query_idx[exists],
                            node_starts.take(child_idx),
                            node_starts.take(child_idx + 1),
                        )
                    )
                else:
                    stack.append((level + 1, query_idx[exists], child_idx, branch_cost))
        return MatchRanges(*map(np.concatenate, zip(*ranges)))


def expand_ranges(ranges: MatchRanges) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges into (query index, path index) pairs, yielded in batches of bounded size."""
    end_offsets = (ranges.stop - ranges.start).cumsum()
    for batch_start in range(
        0, end_offsets[-1] if len(end_offsets) else 0, _PAIR_BATCH_SIZE
    ):
        pair_idx = np.arange(
            batch_start, min(batch_start + _PAIR_BATCH_SIZE, end_offsets[-1])
        )
        range_idx = end_offsets.searchsorted(pair_idx, side="right")
        yield ranges.query[range_idx], ranges.stop[range_idx] - (
            end_offsets[range_idx] - pair_idx
        )


def find_near_pairs(
    queries: WordBatch, entries: WordBatch, trie: Trie
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the indices of ``queries`` and of ``entries`` in ``trie`` that are one edit apart.

    When every word is used as a query, each pair is found exactly once.
    """
    for query_idx, entry_idx in expand_ranges(trie.search(queries)):
        is_match = _verify_candidates(
            queries, query_idx, entries, entry_idx, trie.sides[entry_idx]
        )
        yield query_idx[is_match], entry_idx[is_match]


def _verify_candidates(
    queries: WordBatch,
    query_idx: np.ndarray,
    entries: WordBatch,
    entry_idx: np.ndarray,
    side: np.ndarray,
) -> np.ndarray:
    query_len = queries.lengths[query_idx]
    entry_len = entries.lengths[entry_idx]

    def count_matching_chars(
        query_pos: np.ndarray, entry_pos: np.ndarray, step: int
    ) -> np.ndarray:
        count = np.zeros_like(query_idx)
        limit = np.minimum(query_len, entry_len)
        active = np.flatnonzero(limit)
        while len(active):
            offset = step * count[active[0]]
            active = active[
                queries.codes[query_pos[active] + offset]
                == entries.codes[entry_pos[active] + offset]
            ]
            count[active] += 1
            active = active[count[active] < limit[active]]
        return count

    prefix_len = count_matching_chars(
        queries.starts[query_idx], entries.starts[entry_idx], 1
    )
    suffix_len = count_matching_chars(
        queries.ends[query_idx] - 1, entries.ends[entry_idx] - 1, -1
    )
    is_match = (query_len == entry_len + 1) & (prefix_len + suffix_len >= entry_len)

    # Words with the same vector match in both directions, so keep only one of the two.
    substitutions = np.flatnonzero(
        (query_len == entry_len) & (prefix_len + suffix_len == entry_len - 1)
    )
    sub_query_idx = query_idx[substitutions]
    sub_entry_idx = entry_idx[substitutions]
    edit_pos = prefix_len[substitutions]
    is_match[substitutions] = (
        queries.counts[:, sub_query_idx] != entries.counts[:, sub_entry_idx]
    ).any(axis=0) | (
        queries.codes[queries.starts[sub_query_idx] + edit_pos]
        < entries.codes[entries.starts[sub_entry_idx] + edit_pos]
    )
    # Likewise, deduplicate pairs that match on both halves.
    return is_match & ((prefix_len >= entry_len // 2) == (side == HEAD))
