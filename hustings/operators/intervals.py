"""Per-key time intervals in whole seconds, from ``start_time`` to ``end_time`` inclusive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def difference(
    intervals: DataFrame, exclusions: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Subtract ``exclusions`` from ``intervals`` per key, merging the result into the fewest rows.

    Intervals may be overlapping, adjacent, duplicated or empty. Only the distinct interval
    endpoints of each key are sorted.
    """

    def to_boundary_events(
        df: DataFrame, include_delta: int, exclude_delta: int
    ) -> DataFrame:
        return df.filter("start_time <= end_time").selectExpr(
            *key_cols,
            f"""stack(2, start_time, {include_delta}, {exclude_delta},
                         end_time + INTERVAL 1 SECOND, -{include_delta}, -{exclude_delta}) AS (time, held, taken)""",
        )

    deltas = (
        to_boundary_events(intervals, 1, 0)
        .union(to_boundary_events(exclusions, 0, 1))
        .groupBy(*key_cols, "time")
    )
    deltas = deltas.agg(F.sum("held").alias("held"), F.sum("taken").alias("taken"))
    window = Window.partitionBy(*key_cols).orderBy("time")
    is_inside = (F.sum("held").over(window) > 0) & (F.sum("taken").over(window) == 0)
    return (
        deltas.withColumn("is_inside", is_inside)
        .withColumn("was_inside", F.lag("is_inside", default=False).over(window))
        .filter("is_inside != was_inside")
        .withColumn("until", F.lead("time").over(window))
        .filter("is_inside")
        .selectExpr(
            *key_cols, "time AS start_time", "until - INTERVAL 1 SECOND AS end_time"
        )
    )
