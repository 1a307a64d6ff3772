"""Hard negative mining for contrastive training, using exact inner products.

A hard negative has a different label from its anchor but scores nearly as high as a positive. Rows
that score as high or higher are more likely to be mislabelled, so they are excluded.

Anchors and rows are hash-partitioned by id into blocks of bounded size, regardless of their labels
and vectors. Each task multiplies one anchor block by one row block in a residue number system and
keeps the top k rows per score window (see :mod:`hustings.llm.score_windows`). A window function
then selects the global top k from the per-block candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hustings.llm.residues import MAX_PRODUCT, ResidueSystem
from hustings.llm.score_windows import WindowedTopK
from hustings.sources.workspace import temporary_steps, materialize

_CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys(["anchor_id", "place", "id", "score"], pa.int64())
)
# Anchor and row batch sizes for scoring within a task, chosen to fit in the CPU cache.
_ANCHORS_AT_ONCE, _ROWS_AT_ONCE = 128, 1_024
# Lower bound on the block size when splitting blocks to keep all cores busy.
_MIN_BLOCK_ROWS = 8_000


@dataclass(frozen=True)
class MiningConfig:
    """Parameters for selecting positives and negatives.

    Each component x is quantised to ``floor(scale * x)``, so scores are integers. An anchor's
    positives are the top ``n_positives`` other rows with the same label. For each positive, the
    negatives are the top ``n_negatives`` rows with a different label that score between
    ``min_percent`` and ``max_percent`` of the positive's score. A block holds up to roughly
    ``block_values`` vector components.
    """

    scale: int = 256
    n_positives: int = 5
    n_negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    block_values: int = 1 << 22


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Build training triplets from rows with an integer ``vec_id``, ``embedding`` and ``label``.

    Every row that satisfies ``is_anchor`` is compared with all rows. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``.
    Rows are ranked by descending score, with ties broken by ascending id. A positive with a score
    below zero or an empty score window has no negatives and produces no output rows.

    Rows with a null id, label or embedding, or with a null or non-finite component, are dropped.
    Rows are deduplicated by id, keeping the smallest by label and vector. Shorter vectors are
    zero-padded. Other columns are ignored, and empty input gives an empty result. Raises
    ``OverflowError`` if vector norms are so large that a score might not fit in 62 bits.
    """
    with temporary_steps() as keep:
        rows = materialize(_quantise_vectors(vectors, is_anchor, config.scale))
        search = _BlockSearch(rows, config.block_values)
        anchors = rows.where("is_anchor")
        full_range = F.expr(
            f"array(named_struct('low', -{MAX_PRODUCT}L, 'high', {MAX_PRODUCT}L))"
        )
        positives = search.best(
            anchors.withColumn("windows", full_range), config.n_positives, True
        )

        def percent_of_score(percent: int) -> Column:
            return F.col("score").cast("decimal(19)") * percent / 100

        low = F.ceil(percent_of_score(config.min_percent))
        high = F.floor(percent_of_score(config.max_percent))
        windows = positives.select(
            "anchor_id",
            F.col("id").alias("positive_id"),
            F.col("score").alias("positive_score"),
            low.cast("long").alias("low"),
            high.cast("long").alias("high"),
        )
        window_list = F.sort_array(F.collect_list(F.struct(windows.columns[1:]))).alias(
            "windows"
        )
        windows = materialize(
            windows.where("low <= high").groupBy("anchor_id").agg(window_list)
        )

        anchors_with_windows = anchors.join(
            windows.withColumnRenamed("anchor_id", "id"), "id"
        )
        negatives = search.best(anchors_with_windows, config.n_negatives, False)
        pairs = windows.select(
            "anchor_id", F.posexplode("windows").alias("place", "window")
        )
        triplets = negatives.join(pairs, ["anchor_id", "place"]).selectExpr(
            *("anchor_id", "window.positive_id", "rank", "id AS negative_id"),
            *("window.positive_score", "score AS negative_score"),
        )
        return keep(triplets)


def _quantise_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Return one row per valid ``id`` with its ``label``, integer ``vector`` and ``is_anchor``."""
    components = F.col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, and a null component makes the whole predicate null.
    finite_vectors = vectors.where(F.forall(components, lambda x: F.abs(x) < math.inf))
    row = F.struct(
        F.col("label").cast("string").alias("label"),
        F.transform(components, lambda x: F.floor(scale * x)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    rows = finite_vectors.select(
        F.col("vec_id").cast("long").alias("id"), row.alias("row")
    )
    valid_rows = rows.where("id IS NOT NULL AND row.label IS NOT NULL")
    return valid_rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


class _BlockSearch:
    """Blocked brute-force search of the materialized ``rows``, using their anchors as queries."""

    def __init__(self, rows: DataFrame, block_values: int):
        n_rows, n_anchors, n_dims, max_squared_norm = rows.selectExpr(
            *("count(*)", "count_if(is_anchor)", "coalesce(max(size(vector)), 0)"),
            "coalesce(max(aggregate(vector, 0D, (total, x) -> total + pow(x, 2))), 0D)",
        ).first()
        self._rows, self._width = rows, n_dims
        # All rows are shuffled to every anchor block, so use as few anchor blocks as possible.
        self._n_anchor_blocks = 1 + n_anchors * max(n_dims, 1) // block_values
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        self._n_row_blocks = max(
            1 + n_rows * max(n_dims, 1) // block_values,
            min(n_cores // self._n_anchor_blocks, n_rows // _MIN_BLOCK_ROWS),
        )
        # By Cauchy-Schwarz, no score exceeds the maximum squared norm.
        self._system = ResidueSystem(math.ceil(max_squared_norm * (1 + 1e-9)))

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows in each of the anchors' ``windows`` (``low`` to ``high``).

        The result has ``anchor_id``, the window index ``place``, and the row's ``id``, ``score``
        and ``rank``.
        """
        n_dims, residue_system = self._width, self._system

        def search_tile(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
            batches = _top_k_in_block(
                anchor_block, row_block, n_dims, residue_system, k, same_label
            )
            return pa.Table.from_batches(batches, _CANDIDATE_SCHEMA)

        n_row_blocks = self._n_row_blocks
        n_anchor_blocks = self._n_anchor_blocks
        first_tile = f"pmod(xxhash64(id), {n_anchor_blocks}) * {n_row_blocks}"
        anchor_tiles = f"sequence({first_tile}, {first_tile} + {n_row_blocks - 1})"
        row_tiles = f"sequence(pmod(xxhash64(id), {n_row_blocks}), {n_row_blocks * n_anchor_blocks - 1}, {n_row_blocks})"
        sides = (
            anchors.selectExpr(
                "id", "label", "vector", "windows", f"explode({anchor_tiles}) tile"
            ),
            self._rows.selectExpr(
                "id", "label", "vector", f"explode({row_tiles}) tile"
            ),
        )
        # Both sides derive from one DataFrame, so re-alias their columns to disambiguate the cogroup.
        grouped_anchors, grouped_rows = (
            side.toDF(*side.columns)
            .withColumn("tile", F.col("tile").cast("int"))
            .repartitionById(n_row_blocks * n_anchor_blocks, "tile")
            .groupBy("tile")
            for side in sides
        )
        candidates = grouped_anchors.cogroup(grouped_rows).applyInArrow(
            search_tile, from_arrow_schema(_CANDIDATE_SCHEMA)
        )
        rank_window = Window.partitionBy("anchor_id", "place").orderBy(
            F.desc("score"), "id"
        )
        ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
        return ranked.where(F.col("rank") <= k)


def _top_k_in_block(
    anchors: pa.Table,
    block: pa.Table,
    n_dims: int,
    residue_system: ResidueSystem,
    k: int,
    same_label: bool,
) -> Iterator[pa.RecordBatch]:
    if not len(anchors) or not len(block):
        return
    unique_labels = block["label"].unique()
    anchor_labels, row_labels = (
        pc.index_in(side["label"], unique_labels).fill_null(-1).to_numpy()
        for side in (anchors, block)
    )
    # Sort rows by id so that the first of any tied scores is the one to keep. For same-label
    # searches, sort by label first so that rows with other labels can be skipped.
    order = np.lexsort([block["id"].to_numpy(), row_labels * same_label])
    block, row_labels = block.take(order), row_labels[order]
    row_ids = block["id"].to_numpy()
    residues = residue_system.encode(_as_matrix(block["vector"], n_dims))
    order = anchor_labels.argsort()
    anchors, anchor_labels = anchors.take(order), anchor_labels[order]
    anchor_ids = anchors["id"].to_numpy()
    vectors = _as_matrix(anchors["vector"], n_dims)
    starts, stops = (
        row_labels.searchsorted(anchor_labels, side) for side in ("left", "right")
    )
    if not same_label:
        starts[:], stops[:] = 0, len(row_ids)

    for batch in _batch_anchors(starts):
        batch_ids = anchor_ids[batch]
        batch_labels = anchor_labels[batch]
        top_k = WindowedTopK(anchors["windows"][batch].combine_chunks(), k)
        for row_slice in _growing_slices(starts[batch][0], stops[batch][-1]):
            anchor_idx, row_idx, scores = top_k.in_reach(
                residue_system.products(vectors[batch], residues[:, row_slice])
            )
            row_idx += row_slice.start
            labels_match = batch_labels[anchor_idx] == row_labels[row_idx]
            is_eligible = (labels_match == same_label) & (
                batch_ids[anchor_idx] != row_ids[row_idx]
            )
            top_k.offer(
                anchor_idx[is_eligible], row_idx[is_eligible], scores[is_eligible]
            )
        anchor_idx, window_idx, row_idx, scores = top_k.found()
        yield pa.record_batch(
            [batch_ids[anchor_idx], window_idx, row_ids[row_idx], scores],
            _CANDIDATE_SCHEMA,
        )


def _batch_anchors(starts: np.ndarray) -> Iterator[slice]:
    """Yield slices of anchors whose row ranges start close together, to limit wasted scoring."""
    _, group_starts = np.unique(starts // _ROWS_AT_ONCE, return_index=True)
    for group_start, group_stop in pairwise([*group_starts, len(starts)]):
        for start in range(group_start, group_stop, _ANCHORS_AT_ONCE):
            yield slice(start, min(start + _ANCHORS_AT_ONCE, group_stop))


def _growing_slices(start: int, stop: int) -> Iterator[slice]:
    """Yield row slices that start small, while score windows are still wide and match many rows."""
    size = 16
    while start < stop:
        yield slice(start, min(start + size, stop))
        start = start + size
        size = min(4 * size, _ROWS_AT_ONCE)


def _as_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    has_value = np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix
