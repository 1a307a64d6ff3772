"""Row deduplication.

Deduplication runs as an aggregation, so each task reduces its own duplicates before the shuffle.
Even a key with a billion duplicates reaches its reducer as one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Order = Sequence[str | Column]


def keep_first(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Order,
    columns: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return ``columns`` from the first row of each key, ordered by ``order_by``.

    ``extra_aggs`` are additional aggregates, computed over all rows of the key.
    """
    return _deduplicate_by_key(F.min_by, df, key_cols, order_by, columns, extra_aggs)


def keep_last(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Order,
    columns: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Like :func:`keep_first`, but keep the last row of each key."""
    return _deduplicate_by_key(F.max_by, df, key_cols, order_by, columns, extra_aggs)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Keep the first occurrence of each distinct row in a stream.

    In streaming mode, Spark shuffles every duplicate to the task that holds the row's state, so
    duplicates within each Arrow batch are dropped map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def _deduplicate_by_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Order,
    columns: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in columns if name not in key_cols]
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_copy")
    deduplicated = df.groupBy(*key_cols).agg(selected_row, *extra_aggs)
    return deduplicated.select(
        *key_cols, "_copy.*", *deduplicated.columns[len(key_cols) + 1 :]
    )
