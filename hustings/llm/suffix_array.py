"""Distributed suffix array over multiple symbol sequences, used to find repeated substrings.

The input has one row per symbol: ``symbol``, its position ``at``, the number of symbols ``before``
it in its sequence, and the number ``remaining`` from it onwards. Positions are consecutive within a
sequence and determine which of two occurrences is earlier.

Suffixes are ranked by prefix doubling (Manber and Myers, 1993), skipping those whose rank is final.
No step collects a group of equal prefixes in one task, since such a group can be arbitrarily large.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from hustings.operators.frames import union_all
from hustings.operators.joins import skew_join
from hustings.sources.workspace import temporary_steps, materialize

# Each block of the array covers 2**BLOCK_BITS ranks. Each pass merges 2**_MERGE_BITS blocks.
BLOCK_BITS = 12
_MERGE_BITS = 8
_INTERVAL_FIELDS = ("rank", "at", "length", "source")


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array stored as a ``rank`` per position.

    In ``suffixes``, ``rank`` is the number of suffixes that sort before the one at that position,
    so equal suffixes share a rank. ``prefixes[k]`` holds the same ranking for prefixes of ``2**k``
    symbols, restricted to those that occur more than once.
    """

    suffixes: DataFrame
    prefixes: list[DataFrame]
    size: int

    @classmethod
    def build(cls, symbols: DataFrame) -> SuffixArray:
        size = symbols.count()
        pairs = symbols.selectExpr(
            "at", "before", "remaining", "0L AS rank", "symbol AS next"
        )
        bucket_bits = size.bit_length() // 2
        ranked, n_unresolved = _refine_ranks(
            pairs, F.shiftright("next", 63 - bucket_bits), 1
        )
        resolved, prefixes = [], []
        for level in count():
            prefix_length = 1 << level
            resolved.append(ranked.filter("NOT is_open"))
            if not n_unresolved:
                return cls(
                    union_all(resolved).select("at", "remaining", "rank"),
                    prefixes,
                    size,
                )
            prefixes.append(ranked.filter("is_open"))
            next_ranks = union_all([*resolved, prefixes[-1]]).filter(
                F.col("before") >= prefix_length
            )
            next_ranks = next_ranks.selectExpr(
                f"at - {prefix_length} AS at", "rank AS next"
            )
            pairs = prefixes[-1].join(next_ranks, "at", "left").fillna({"next": -1})
            ranked, n_unresolved = _refine_ranks(
                pairs, F.shiftright("next", bucket_bits), 2 * prefix_length
            )

    def common_prefixes(self) -> DataFrame:
        """Compute the longest common prefix (LCP) array, with one row per distinct suffix.

        Each row has the suffix's ``rank``, its earliest position ``at``, and the ``length`` of its
        LCP with the next suffix. The length is computed by binary lifting: prefix ranks are
        compared to determine one bit at a time, most significant first.
        """
        distinct_suffixes = self.suffixes.groupBy("rank", "remaining").agg(
            F.min("at").alias("first"), F.count("*").alias("n_copies")
        )
        successors = distinct_suffixes.selectExpr(
            "rank AS next", "first AS second", "remaining AS room"
        )
        pairs = (
            distinct_suffixes.withColumn("next", F.col("rank") + F.col("n_copies"))
            .join(successors, "next", "left")
            .selectExpr(
                "rank",
                "first",
                "second",
                "least(remaining, room) AS room",
                "0L AS length",
            )
        )
        for level, prefixes in reversed(list(enumerate(self.prefixes))):
            candidate_length = F.col("length") + (1 << level)
            for side in ("first", "second"):
                position = F.when(
                    candidate_length <= F.col("room"), F.col(side) + F.col("length")
                )
                ranks = prefixes.selectExpr("at", f"rank AS {side}_rank")
                pairs = skew_join(
                    pairs.withColumn("at", position), ranks, ["at"], "left", ["rank"]
                )
            length = F.when(
                F.expr("first_rank = second_rank"), candidate_length
            ).otherwise(F.col("length"))
            pairs = materialize(
                pairs.select("rank", "first", "second", "room", length.alias("length"))
            )
        return pairs.selectExpr("rank", "first AS at", "length")

    def earlier_copies(self, block_bits: int = BLOCK_BITS) -> DataFrame:
        """Find the longest substring at each position ``at`` that occurs at an earlier ``source``.

        Suffixes with a common prefix form an LCP interval, in which all but the earliest are
        duplicates. Each block of the array resolves the intervals it fully contains. Intervals that
        cross a block boundary carry one representative suffix into the next, larger block.
        """
        with temporary_steps() as persist_result:
            lcp_rows = persist_result(self.common_prefixes())
        first_occurrences = lcp_rows.selectExpr("rank", "at AS source")
        duplicate_suffixes = skew_join(
            self.suffixes, first_occurrences, ["rank"], "inner", ["at"]
        ).filter("at > source")
        repeats = [duplicate_suffixes.selectExpr("at", "remaining AS length", "source")]
        schema = ", ".join(f"{name} long" for name in _INTERVAL_FIELDS)
        for bits in count(block_bits, _MERGE_BITS):
            blocks = lcp_rows.groupBy(F.shiftright("rank", bits).alias("block"))
            merged = materialize(blocks.applyInArrow(_close_intervals, schema))
            repeats.append(merged.filter("source IS NOT NULL").drop("rank"))
            if self.size <= 1 << bits:
                return union_all(repeats)
            lcp_rows = merged.filter("source IS NULL").drop("source")


def _refine_ranks(
    pairs: DataFrame, bucket: Column, prefix_length: int
) -> tuple[DataFrame, int]:
    """Break ties within each ``rank`` by ``next``, ranking suffixes by ``prefix_length`` symbols.

    Cumulative counts are computed within each ``bucket`` of ``next`` and then across buckets, which
    limits each window partition to roughly the square root of the total row count.
    """

    def exclusive_cumsum(partition_cols: list[str], order_col: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(partition_cols).orderBy(order_col)
        ) - F.col("count")

    with temporary_steps() as persist_result:
        pairs = materialize(pairs)
        groups = pairs.groupBy("rank", "next").count().withColumn("stretch", bucket)
        bucket_counts = groups.groupBy("rank", "stretch").agg(
            F.sum("count").alias("count")
        )
        bucket_offsets = bucket_counts.select(
            "rank", "stretch", exclusive_cumsum(["rank"], "stretch").alias("start")
        )
        groups = groups.withColumn(
            "within", exclusive_cumsum(["rank", "stretch"], "next")
        )
        groups = groups.join(bucket_offsets, ["rank", "stretch"])
        ranked = skew_join(pairs, groups, ["rank", "next"], "inner", ["at"]).selectExpr(
            "at",
            "before",
            "remaining",
            "rank + start + within AS rank",
            f"count > 1 AND remaining >= {prefix_length} AS is_open",
        )
        observation = Observation()
        return (
            persist_result(
                ranked.observe(observation, F.count_if("is_open").alias("n"))
            ),
            observation.get["n"],
        )


def _close_intervals(block: pa.Table) -> pa.Table:
    """Return a block's repeats, plus a representative with null ``source`` per open interval.

    Two adjacent suffixes are merged if their LCP is at least as long as with any other suffix. The
    later one is emitted as a repeat of the earlier one, which then represents both.
    """
    stack, repeats = [], []
    for rank, position, length in sorted(
        zip(*(block[name].to_pylist() for name in _INTERVAL_FIELDS[:3]))
    ):
        while stack:
            left_rank, left_position, lcp = stack[-1]
            is_deepest = lcp >= stack[-2][2] if len(stack) > 1 else left_rank == 0
            if lcp < length or not is_deepest:
                break
            stack.pop()
            if lcp:
                repeats.append(
                    (
                        None,
                        max(position, left_position),
                        lcp,
                        min(position, left_position),
                    )
                )
            rank = left_rank
            position = min(position, left_position)
        stack.append((rank, position, length))
    columns = zip(*repeats, *((*suffix, None) for suffix in stack))
    return pa.table(
        [pa.array(column, pa.int64()) for column in columns], list(_INTERVAL_FIELDS)
    )
