"""Track, per target, the time ranges that were requested but have not been stored.

Timelines are returned newest first, so interrupted pagination leaves a gap *before* the posts that
were fetched. Those posts are kept and their time range is not requested again, but no high-water
mark may advance past the gap until it is filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.operators.frames import create_local_df
from hustings.operators.intervals import difference
from hustings.plans.collection.roster import TARGET_KEY
from hustings.sources.inputs import Inputs
from hustings.sources.tables import TableSet
from hustings.sources.workspace import materialize

SPAN_COLUMNS = (*TARGET_KEY, "start_time", "end_time")

_SPAN_SCHEMA = (
    "account bigint, period string, start_time timestamp_ntz, end_time timestamp_ntz"
)


class GapState:
    """The open gaps of a landing directory, and the ``covered`` spans around them.

    A target is removed once its last gap is closed, so both tables only hold targets with gaps.
    """

    def __init__(self, spark: SparkSession, landing_dir: str):
        self._spark = spark
        self._store = TableSet(spark, f"{landing_dir}/fetch_progress")

    @classmethod
    def of(cls, inputs: Inputs) -> GapState:
        """Return the gap state for the landing directory of ``inputs``."""
        states = [cls(inputs.spark, landing_dir) for landing_dir in inputs.landing_dirs]
        return next((state for state in states if state._store.exists()), states[0])

    def open(self, requested_spans: DataFrame) -> None:
        """Record spans as gaps, excluding any time that is already covered."""
        gaps, covered = self._read()
        self._replace(gaps.union(requested_spans.select(*SPAN_COLUMNS)), covered)

    def close(self, completed_spans: DataFrame) -> None:
        """Mark spans as covered once all their posts have been written."""
        gaps, covered = self._read()
        self._replace(gaps, covered.union(completed_spans.select(*SPAN_COLUMNS)))

    def lacking(self, requested_spans: DataFrame) -> DataFrame:
        """Return ``requested_spans`` plus their targets' open gaps, minus the covered time.

        Spans of targets without gaps are returned as is.
        """
        if not self._store.exists():
            return requested_spans
        gaps, covered = self._read()
        target_gaps = gaps.join(
            requested_spans.select(*TARGET_KEY), list(TARGET_KEY), "left_semi"
        )
        return difference(requested_spans.union(target_gaps), covered, TARGET_KEY)

    def with_first(self, plan: DataFrame, since: str) -> DataFrame:
        """Add ``gap_start``: the start of the first gap ending at or after ``since``, if any."""
        if not self._store.exists():
            return plan.withColumn("gap_start", F.lit(None).cast("timestamp_ntz"))
        gaps, _ = self._read()
        gaps_by_target = gaps.groupBy(*TARGET_KEY).agg(
            F.expr("collect_list((start_time, end_time)) AS gaps")
        )
        gap_start_expr = f"array_min(filter(gaps, gap -> gap.end_time >= {since}).start_time) AS gap_start"
        return plan.join(gaps_by_target, list(TARGET_KEY), "left").selectExpr(
            *plan.columns, gap_start_expr
        )

    def _read(self) -> tuple[DataFrame, DataFrame]:
        if not self._store.exists():
            return (create_local_df(self._spark, [], _SPAN_SCHEMA),) * 2
        tables = self._store.read()
        return tables["gaps"], tables["covered"]

    def _replace(self, requested_spans: DataFrame, covered: DataFrame) -> None:
        gaps = materialize(difference(requested_spans, covered, TARGET_KEY))
        retained_coverage = covered.join(
            gaps.select(*TARGET_KEY), list(TARGET_KEY), "left_semi"
        )
        self._store.replace(
            {"gaps": gaps, "covered": difference(retained_coverage, gaps, TARGET_KEY)}
        )


def get_earliest_fetched_times(posts: DataFrame) -> DataFrame:
    """Return each request's earliest post time as ``reached``.

    ``posts`` must include ``page_id`` and ``pos``. More posts may exist within that same second.
    Requests whose posts are not ordered newest first are omitted, as their coverage is unknown.
    """
    post_times = F.expr(
        "sort_array(collect_list((pos, created_at))).created_at AS times"
    )
    pages = (
        posts.dropna(subset="created_at")
        .groupBy(*SPAN_COLUMNS, "page_id")
        .agg(post_times)
    )
    page_bounds = pages.selectExpr(
        *(
            *SPAN_COLUMNS,
            "page_id",
            "array_min(times) AS oldest",
            "array_max(times) AS newest",
        ),
        "times = sort_array(times, false) AS is_sorted",
    )
    request_window = Window.partitionBy(*SPAN_COLUMNS).orderBy("page_id")
    return (
        page_bounds.withColumn("before", F.lag("oldest").over(request_window))
        .groupBy(*SPAN_COLUMNS)
        .agg(
            F.min("oldest").alias("reached"),
            F.expr(
                "bool_and(is_sorted AND (newest > before) IS NOT TRUE) AS is_sorted"
            ),
        )
        .filter("is_sorted")
        .drop("is_sorted")
    )
