"""All-pairs Hamming distance search over 64-bit fingerprints, using vantage-point trees.

Each tree node partitions its fingerprints into rings by distance from its vantage point. By the
triangle inequality, fingerprints whose rings are k apart differ in at least k bits. Each
fingerprint therefore has a *primary* row in its own ring and *replicas* in the neighbouring rings
that could contain a match, and all other branches are pruned. Spark splits the nodes into shards of
bounded size, which overlap at their boundaries and can be searched independently.

Distances over all 64 bits concentrate around 32, so a plain tree would replicate a fingerprint into
most branches at every level. Distances are therefore measured on blocks of bits, whose bounds are
additive. For radius r, the bits are split into r + 1 parts, with one tree starting at each part.
For any two close fingerprints there is a tree such that they agree on its starting part and differ
in at most k bits over the next k parts (Qin and Xiao, VLDB 2018). A tree's root, which splits on
the next part, thus needs one replica per fingerprint, and the levels below it, which split on the
starting part, need none. Only nodes whose fingerprints all agree on the starting part are split on
further blocks, which adds more replicas.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hustings.operators.frames import union_all
from hustings.operators.joins import skew_join
from hustings.session import get_fixed_partition_count
from hustings.sources.workspace import materialize

FINGERPRINT_BITS = 64
SHARD_ROWS = 16_384
_MIN_SPLIT_ROWS = 2_048
# Number of fingerprints compared against a range of rings at a time.
_TILE_SIZE = 256
_LAST_BLOCKS_BITS = 4

# Pairs are parallel arrays of row indices in a shard. A reducer combines batches of pairs, given
# the shard's row count.
Pairs = tuple[np.ndarray, np.ndarray]
PairReducer = Callable[[Iterator[Pairs], int], Pairs]


class _BitBlock(NamedTuple):
    """A bit range relative to a tree's starting part, and its cumulative distance budget."""

    bits: range
    budget: int


@dataclass(frozen=True)
class _VantagePointForest:
    radius: int

    def __post_init__(self) -> None:
        if not 0 <= self.radius < FINGERPRINT_BITS:
            raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1}")

    @property
    def parts(self) -> list[_BitBlock]:
        width = FINGERPRINT_BITS // (self.radius + 1)
        return [
            _BitBlock(range(k * width, (k + 1) * width), k)
            for k in range(self.radius + 1)
        ]

    def blocks_with_guests(self) -> Iterator[_BitBlock]:
        yield from self.parts[1:2]
        for bits, budget in self.parts[2:]:
            for start in range(0, len(bits), _LAST_BLOCKS_BITS):
                yield _BitBlock(bits[start : start + _LAST_BLOCKS_BITS], budget)

    def mask(self, block: _BitBlock) -> Column:
        """Return the block's bitmask for each row's ``tree``."""
        starts = (part.bits.start for part in self.parts)
        masks = [
            sum(1 << (start + bit) % FINGERPRINT_BITS for bit in block.bits)
            for start in starts
        ]
        return F.lit(np.array(masks, np.uint64).view(np.int64))[F.col("tree")]

    def first_tree(self, xor_values: np.ndarray) -> np.ndarray:
        """Return the first tree guaranteed to find each pair. Only that tree emits the pair."""
        starts = np.array([part.bits.start for part in self.parts], np.uint64)
        part_mask = np.uint64((1 << len(self.parts[0].bits)) - 1)
        part_distances = np.bitwise_count(xor_values[:, None] >> starts & part_mask)
        trees = np.arange(len(starts))
        within_budget = [
            (np.roll(part_distances, -tree, 1).cumsum(axis=1) <= trees).all(axis=1)
            for tree in trees
        ]
        return np.argmax(within_budget, axis=0)


def find_close_pairs(
    fingerprints: DataFrame, radius: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return each pair ``a`` < ``b`` of ``fingerprint`` values within ``radius`` bits, once."""
    pairs = _search(
        fingerprints, _VantagePointForest(radius), shard_rows, _concat_pairs
    )
    return pairs.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "bit_count(a ^ b) AS bits"
    )


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as :func:`find_close_pairs`.

    Each shard reduces its pairs to a spanning forest, so a dense cluster produces few rows.
    """
    return _search(
        fingerprints, _VantagePointForest(radius), shard_rows, _spanning_forest
    )


def build_shards(
    fingerprints: DataFrame, radius: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Build the trees and return their leaves as ``tree``, ``node``, ``fingerprint`` and ``spent``.

    ``spent`` is the distance budget used so far. Each fingerprint has one primary row per tree,
    where ``spent`` is 0.
    """
    forest = _VantagePointForest(radius)
    observation = Observation()
    distinct_df = fingerprints.select("fingerprint").dropna().distinct()
    distinct_df = materialize(distinct_df.observe(observation, F.count("*").alias("n")))
    # To balance tasks, cap the shard size at one task's share of all primary and replica rows.
    rows_per_task = (
        2
        * (radius + 1)
        * observation.get["n"]
        // get_fixed_partition_count(fingerprints.sparkSession)
    )
    shard_rows = min(shard_rows, max(rows_per_task, _MIN_SPLIT_ROWS))
    tree_expr = f"explode(sequence(0, {radius})) AS tree"
    df = distinct_df.selectExpr(tree_expr, "fingerprint", "0 AS spent")
    df = df.withColumn("node", F.col("tree").cast("long"))

    leaves = []
    blocks = list(forest.blocks_with_guests())
    for depth in count():
        nodes, any_oversized, any_splittable = _choose_vantage_points(
            df, forest, shard_rows if depth else 0
        )
        joined = skew_join(df, nodes, ["node"], "inner", ["fingerprint"])
        if not (any_splittable or (any_oversized and blocks)):
            return union_all([*leaves, joined]).select(
                "tree", "node", "fingerprint", "spent"
            )
        block = (
            forest.parts[0]
            if any_splittable and (depth or not blocks)
            else blocks.pop(0)
        )
        leaves.append(joined.filter("NOT overfull"))
        df = materialize(
            _partition_into_rings(joined.filter("overfull"), forest, block)
        )


def _choose_vantage_points(
    df: DataFrame, forest: _VantagePointForest, max_rows: int
) -> tuple[DataFrame, bool, bool]:
    """Choose each node's vantage point, dropping replica-only nodes since they produce no pairs.

    Also return whether any node exceeds ``max_rows``, and whether any such node can be split on
    its tree's starting part.
    """
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    nodes = df.groupBy("tree", "node").agg(
        F.min_by("fingerprint", F.xxhash64("fingerprint", "node")).alias("vantage"),
        (F.count("*") > max_rows).alias("overfull"),
        (varying_bits.bitwiseAND(forest.mask(forest.parts[0])) != 0).alias("varied"),
        (F.min("spent") == 0).alias("inhabited"),
    )
    observation = Observation()
    metric_exprs = (
        "count_if(overfull) AS overfull",
        "count_if(overfull AND varied) AS varied",
    )
    nodes = nodes.filter("inhabited").observe(observation, *map(F.expr, metric_exprs))
    nodes = materialize(nodes.select("node", "vantage", "overfull"))
    return nodes, observation.get["overfull"] > 0, observation.get["varied"] > 0


def _partition_into_rings(
    df: DataFrame, forest: _VantagePointForest, block: _BitBlock
) -> DataFrame:
    """Assign each fingerprint to its ring and replicate it to rings within its remaining budget."""
    differing_bits = F.col("fingerprint").bitwiseXOR(F.col("vantage"))
    ring = own_ring = F.bit_count(differing_bits.bitwiseAND(forest.mask(block)))
    if block.budget:
        remaining_budget = block.budget - F.col("spent")
        # When two primary rows fall into different rings, only the inner one needs replicating.
        min_ring = F.when(F.col("spent") == 0, own_ring).otherwise(
            F.greatest(own_ring - remaining_budget, F.lit(0))
        )
        ring = F.explode(
            F.sequence(
                min_ring, F.least(own_ring + remaining_budget, F.lit(len(block.bits)))
            )
        )
    return df.withColumn("ring", ring).select(
        "tree",
        "fingerprint",
        (F.col("spent") + F.abs(F.col("ring") - own_ring)).alias("spent"),
        F.xxhash64("node", "ring").alias("node"),
    )


def _search(
    fingerprints: DataFrame,
    forest: _VantagePointForest,
    shard_rows: int,
    reducer: PairReducer,
) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        signed_values = shard["fingerprint"].to_numpy()
        is_primary = shard["spent"].to_numpy() == 0
        tree = shard["tree"][0].as_py()
        a, b = reducer(
            _find_pairs_in_shard(
                signed_values.view(np.uint64), is_primary, forest, tree
            ),
            len(signed_values),
        )
        return pa.table({"a": signed_values[a], "b": signed_values[b]})

    leaves = build_shards(fingerprints, forest.radius, shard_rows)
    return leaves.groupBy("node").applyInArrow(search_shard, "a long, b long")


def _find_pairs_in_shard(
    values: np.ndarray, is_primary: np.ndarray, forest: _VantagePointForest, tree: int
) -> Iterator[Pairs]:
    """Yield this tree's pairs that include a primary row, pruning with a 64-bit vantage point."""
    radius = forest.radius
    rings = np.bitwise_count(values ^ values[0]).astype(np.int64)
    for ring in np.unique(rings[is_primary]):
        primaries = np.flatnonzero(is_primary & (rings == ring))
        candidates = np.flatnonzero(np.abs(rings - ring) <= radius)
        candidate_values = values[candidates]
        for start in range(0, len(primaries), _TILE_SIZE):
            tile = primaries[start : start + _TILE_SIZE]
            matches = np.flatnonzero(
                np.bitwise_count(values[tile, None] ^ candidate_values) <= radius
            )
            a = tile[matches // len(candidates)]
            b = candidates[matches % len(candidates)]
            is_canonical = (a < b) | ~is_primary[b]
            if is_canonical.any():
                should_emit = is_canonical & (
                    forest.first_tree(values[a] ^ values[b]) == tree
                )
                yield a[should_emit], b[should_emit]


def _concat_pairs(found: Iterator[Pairs], n: int) -> Pairs:
    return tuple(np.concatenate([np.zeros((2, 0), np.intp), *found], axis=1))


def _spanning_forest(found: Iterator[Pairs], n: int) -> Pairs:
    """Run union-find over ``n`` indices, linking each to the smallest index in its component."""
    indices, root = np.arange(n), np.arange(n)
    for a, b in found:
        while (is_disjoint := root[a] != root[b]).any():
            a, b = root[a[is_disjoint]], root[b[is_disjoint]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    has_parent = root != indices
    return indices[has_parent], root[has_parent]
