"""Running counts for monitoring collection progress.

Counts are kept in Spark's state store and only updated ones are written, so the cost of a batch
does not grow with the data already processed. Posts are deduplicated by id before they are
counted, which spreads a high-volume account across all partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.copies import deduplicate_stream
from hustings.plans.collection.archive import build_catalog
from hustings.plans.collection.gaps import GapState
from hustings.plans.collection.planning import plan_targets, resume_from, with_period
from hustings.plans.collection.roster import TARGET_KEY
from hustings.sources.inputs import Inputs
from hustings.sources.tables import KeyedTable
from hustings.sources.workspace import checkpoint_rows, new_shared_path
from hustings.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def _deduplicate_post_ids(posts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``key`` and ``id``, with ``id`` renamed to ``new_id``."""
    return deduplicate_stream(posts.select(*key, F.col("id").alias("new_id")))


def _aggregate_post_activity(posts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count distinct posts per key, with the min and max post time across all their versions."""
    timestamps = posts.select(*key, "posted_at")
    events = timestamps.unionByName(
        _deduplicate_post_ids(posts, key), allowMissingColumns=True
    )
    return events.groupBy(*key).agg(
        F.count("new_id").alias("n_posts"),
        F.min("posted_at").alias("first_post"),
        F.max("posted_at").alias("last_post"),
    )


def _read_post_stream(inputs: Inputs, pace: Pace) -> DataFrame:
    post_stream = inputs.stream("fetched_posts", pace.files_per_batch)
    return post_stream.selectExpr("id", "author_id", "created_at AS posted_at").dropna()


def stream_daily_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily post counts per account, with each day's first and last post time."""
    output_dir = output_dir or new_shared_path(spark, "counts")
    key = ["author_id", "post_date"]
    table = KeyedTable(spark, f"{output_dir}/daily_counts", key)
    posts = _read_post_stream(Inputs(spark, input_dir), pace)
    dated_posts = posts.withColumn("post_date", F.col("posted_at").cast("date"))
    run_stream(_aggregate_post_activity(dated_posts, key), table, pace)
    return table.read()


def stream_high_water_marks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Advance each target's high-water mark (latest post time) and ``resume_from`` as pages land.

    The marks are initialized from the archive and never decrease. ``n_seen`` counts the distinct
    posts received in the target's window. ``resume_from`` does not advance past a fetch gap.
    """
    inputs = Inputs(spark, input_dir)
    output_dir = output_dir or new_shared_path(spark, "marks")
    marks = KeyedTable(spark, f"{output_dir}/high_water_marks", TARGET_KEY)
    window_columns = ["start_time", "end_time"]
    if not marks.exists():
        plan = plan_targets(inputs, build_catalog(inputs))
        marks.replace(
            plan.selectExpr(
                *TARGET_KEY, "0L AS n_seen", "newest", "resume_from", *window_columns
            )
        )

    def with_resume_from(df: DataFrame) -> DataFrame:
        with_first_gap = GapState.of(inputs).with_first(df, since="start_time")
        resume_time = F.least(resume_from(), "gap_start")
        return with_first_gap.withColumn("resume_from", resume_time).drop("gap_start")

    def process_batch(batch: DataFrame) -> None:
        activity = checkpoint_rows(batch)
        updated_marks = activity.join(
            marks.matching(activity), list(TARGET_KEY)
        ).selectExpr(
            *TARGET_KEY,
            "n_posts AS n_seen",
            "greatest(newest, last_post) AS newest",
            *window_columns,
        )
        marks.upsert(with_resume_from(updated_marks))

    posts = _read_post_stream(inputs, pace).withColumnRenamed("author_id", "account")
    posts_in_windows = with_period(posts, inputs["collection_windows"], "inner")
    run_stream(
        _aggregate_post_activity(posts_in_windows, TARGET_KEY),
        marks,
        pace,
        process_batch,
    )
    return with_resume_from(marks.read()).drop(*window_columns)


def stream_page_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Reconcile each page header's expected post count with the posts received, as both arrive.

    ``status`` is ``complete``, ``short`` (needs refetching), ``excess`` or ``no_header``. The two
    streams are unioned and aggregated rather than joined, so neither has to wait for the other.
    """
    inputs = Inputs(spark, input_dir)
    table = KeyedTable(
        spark,
        f"{output_dir or new_shared_path(spark, 'audit')}/page_audit",
        ["page_id"],
    )
    headers = inputs.stream("fetch_pages", pace.files_per_batch).select(
        "page_id", "result_count"
    )
    posts = _deduplicate_post_ids(
        inputs.stream("fetched_posts", pace.files_per_batch), ["page_id"]
    )
    page_counts = (
        headers.unionByName(posts, allowMissingColumns=True)
        .groupBy("page_id")
        .agg(
            F.max("result_count").alias("n_expected"),
            F.count("new_id").alias("n_landed"),
        )
    )
    status_expr = """CASE WHEN n_expected IS NULL THEN 'no_header'
                     WHEN n_landed = n_expected THEN 'complete'
                     WHEN n_landed < n_expected THEN 'short'
                     ELSE 'excess' END AS status"""
    run_stream(page_counts.selectExpr("*", status_expr), table, pace)
    return table.read()
