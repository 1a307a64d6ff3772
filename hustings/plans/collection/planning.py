"""Compute each target's resume point and match fetched posts to collection windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.dates import years_spanned
from hustings.operators.joins import skew_join, with_membership_flag
from hustings.plans.collection.archive import build_catalog
from hustings.plans.collection.gaps import GapState
from hustings.plans.collection.roster import (
    TARGET_KEY,
    assign_batches,
    filter_roster_targets,
)
from hustings.plans.loading.posts import (
    normalize_fetched_posts,
    deduplicate_fetched_posts,
)
from hustings.sources.inputs import Inputs

WINDOW_COLUMNS = ("period", "start_time", "end_time")


def resume_from() -> Column:
    """Return ``newest`` plus one second if it is strictly inside the window, else its start."""
    return F.expr(
        "IF(newest > start_time AND newest < end_time, newest + INTERVAL 1 SECOND, start_time)"
    ).alias("resume_from")


def plan_targets(
    inputs: Inputs, catalog: DataFrame, batch: int | None = None
) -> DataFrame:
    """Return each target with its ``catalog`` entry, its window and ``resume_from``.

    ``gap_start`` is where a gap from a failed fetch blocks further collection, if any. ``batch``
    restricts the plan to one batch of the roster.
    """
    roster = inputs["candidats"]
    if batch is not None:
        roster = assign_batches(roster).filter(F.col("batch") == batch)
    targets = filter_roster_targets(roster, inputs["collection_targets"])
    targets_with_catalog = targets.join(catalog, list(TARGET_KEY), "left")
    windows = inputs["collection_windows"].select(*WINDOW_COLUMNS)
    plan = skew_join(targets_with_catalog, windows, ["period"], "left", ["account"])
    plan = plan.fillna(False, ["has_archive", "has_posts"]).select("*", resume_from())
    return GapState.of(inputs).with_first(plan, since="resume_from")


def match_posts_to_targets(
    plan: DataFrame, fetched_posts: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Join each fetched post's latest version to its author's targets whose window contains it."""
    versions = normalize_fetched_posts(fetched_posts).withColumn(
        "account", F.col("author_id")
    )
    posts = deduplicate_fetched_posts(versions, ["account", "posted_at", *columns])
    joined = skew_join(posts, plan, ["account"], "inner", ["tweet_id"])
    return joined.filter("posted_at BETWEEN start_time AND end_time")


def with_period(posts: DataFrame, windows: DataFrame, how: str) -> DataFrame:
    """Join each post to the ``period`` of every window that contains its ``posted_at``.

    The year serves as an equi-join key, so the range condition avoids a nested loop join.
    """
    year = F.explode(years_spanned("start_time", "end_time")).alias("window_year")
    join_condition = F.expr(
        "year(posted_at) = window_year AND posted_at BETWEEN start_time AND end_time"
    )
    joined = posts.join(windows.select(*WINDOW_COLUMNS, year), join_condition, how)
    return joined.select(*posts.columns, "period")


def collection_plan(
    spark: SparkSession, input_dir: str, collection_dir: str | None = None
) -> DataFrame:
    """Return each target's newest stored post time and the time its collection resumes from."""
    inputs = Inputs(spark, input_dir, collection_dir)
    return plan_targets(inputs, build_catalog(inputs)).select(
        *TARGET_KEY, "has_archive", "newest", "start_time", "end_time", "resume_from"
    )


def assign_period(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each fetched post its period, if any, and flag whether it belongs to a target."""
    inputs = Inputs(spark, input_dir)
    posts = deduplicate_fetched_posts(
        normalize_fetched_posts(inputs["fetched_posts"]), ["author_id", "posted_at"]
    )
    posts_with_period = with_period(posts, inputs["collection_windows"], "left")
    targets = inputs["collection_targets"].selectExpr("account AS author_id", "period")
    return with_membership_flag(
        posts_with_period, targets, "is_targeted", ["tweet_id"]
    ).selectExpr(
        "tweet_id", "period", "author_id", "posted_at AS created_at", "is_targeted"
    )
