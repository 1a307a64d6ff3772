"""Row numbers and running totals without a window over a whole table or group.

Rows are range-partitioned into partitions of roughly equal size. Each partition is aggregated
independently, and only the per-partition totals are accumulated sequentially.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.sources.workspace import checkpoint_rows

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers starting at 1, ordered by ``order_by``."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    # Range boundaries are sampled, so checkpoint to keep the partitioning stable before counting.
    checkpointed = checkpoint_rows(
        partitioned.withColumns({"_range": F.spark_partition_id(), "_row": row_index})
    )
    partition_sizes = dict(checkpointed.groupBy("_range").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    row_number = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range] + _row"
    )
    return checkpointed.withColumn(output_col, row_number).drop("_range", "_row")


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the sum of ``value_col`` over the preceding rows in the group.

    Group columns must not be null, and ``order_by`` must be unique within a group.
    """
    partitioned = df.repartitionByRange(*group_cols, order_by)
    checkpointed = checkpoint_rows(
        partitioned.withColumn("_range", F.spark_partition_id())
    )
    range_key = [*group_cols, "_range"]

    def sum_preceding(partition_cols: Sequence[str], sort_col: Column) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(sort_col)
        total = F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(total, F.lit(0))

    range_sums = checkpointed.groupBy(range_key).agg(F.sum(value_col).alias(value_col))
    offsets = range_sums.select(
        *range_key, sum_preceding(group_cols, F.col("_range")).alias("_carried")
    )
    prefix_sum = F.col("_carried") + sum_preceding(range_key, order_by)
    return checkpointed.join(offsets, range_key).select(
        *df.columns, prefix_sum.alias(output_col)
    )
