"""Streaming top-k selection of rows within each anchor's score windows.

Once a window is full, its lower bound rises to the lowest score it holds. Few scores then fall
between an anchor's lowest and highest bounds, so most are rejected with two comparisons, regardless
of the number of windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_INT64_INFO = np.iinfo(np.int64)


class WindowedTopK:
    """Track the top ``k`` rows in each score window of each anchor.

    ``windows`` holds one list of ``low`` and ``high`` bounds per anchor. Both bounds are inclusive.
    Ties go to the row that was offered first.
    """

    def __init__(self, windows: pa.ListArray, k: int):
        lengths = windows.value_lengths().to_numpy()
        bounds = windows.flatten()
        valid_mask = np.arange(lengths.max(initial=1)) < lengths[:, None]
        # Anchors with fewer windows are padded with empty windows that match no score.
        self._high = np.full(valid_mask.shape, _INT64_INFO.min)
        self._high[valid_mask] = bounds.field("high").to_numpy()
        self._scores = np.full((*valid_mask.shape, k), _INT64_INFO.max)
        self._scores[valid_mask] = bounds.field("low").to_numpy()[:, None] - 1
        self._rows = np.full(self._scores.shape, -1)

    def in_reach(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, column and value of top-k candidates in ``scores`` (row per anchor)."""
        lower_bound = self._scores[..., -1].min(axis=1)
        upper_bound = self._high.max(axis=1)
        flat_idx = np.flatnonzero(
            (scores > lower_bound[:, None]) & (scores <= upper_bound[:, None])
        )
        return *np.divmod(flat_idx, scores.shape[1]), scores.take(flat_idx)

    def offer(self, anchors: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Merge each row into the top k of every window of its anchor that contains its score."""
        _, n_windows, k = self._scores.shape
        exceeds_kth = scores[:, None] > self._scores[anchors, :, -1]
        candidate_idx, window_idx = np.nonzero(
            exceeds_kth & (scores[:, None] <= self._high[anchors])
        )
        candidate_windows = anchors[candidate_idx] * n_windows + window_idx
        affected_windows = np.unique(candidate_windows)

        top_scores = self._scores.reshape(-1, k)
        top_rows = self._rows.reshape(-1, k)
        window_ids = np.append(affected_windows.repeat(k), candidate_windows)
        scores = np.append(top_scores[affected_windows], scores[candidate_idx])
        rows = np.append(top_rows[affected_windows], rows[candidate_idx])
        order = np.lexsort([-scores, window_ids])
        top_idx = order[
            window_ids[order].searchsorted(affected_windows)[:, None] + np.arange(k)
        ]
        top_scores[affected_windows], top_rows[affected_windows] = (
            scores[top_idx],
            rows[top_idx],
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, window index, row and score of every top-k entry."""
        anchors, window_idx, _ = filled_slots = np.nonzero(self._rows >= 0)
        return anchors, window_idx, self._rows[filled_slots], self._scores[filled_slots]
