"""Find and backfill late-arriving posts that collection runs have skipped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.parsing import truncate_to_second
from hustings.plans.collection.archive import (
    ARCHIVED_POST_KEY,
    POST_SUMMARY_COLUMNS,
    CatalogSnapshot,
    read_post_versions,
    build_catalog,
)
from hustings.plans.collection.planning import plan_targets, match_posts_to_targets
from hustings.plans.collection.roster import TARGET_KEY
from hustings.plans.collection.runs import append_archive_layer
from hustings.sources.inputs import Inputs
from hustings.sources.schemas import POST_RECORD_SCHEMA
from hustings.sources.workspace import new_shared_path, materialize


def find_skipped_posts(
    plan: DataFrame,
    fetched_posts: DataFrame,
    archived_posts: DataFrame,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return fetched posts that predate their target's ``resume_from`` and are not archived."""
    late_posts = match_posts_to_targets(plan, fetched_posts, columns).filter(
        "posted_at < resume_from"
    )
    return late_posts.join(
        archived_posts.select(*ARCHIVED_POST_KEY).distinct(),
        list(ARCHIVED_POST_KEY),
        "left_anti",
    )


def missed_late_posts(
    spark: SparkSession, input_dir: str, collection_dir: str | None = None
) -> DataFrame:
    """Return unarchived posts that collection will skip because they predate its resume point.

    ``seconds_behind`` is the lookback a backfill needs, measured from the newest stored post.
    """
    inputs = Inputs(spark, input_dir, collection_dir)
    plan = plan_targets(inputs, build_catalog(inputs))
    seconds_behind = (F.col("newest") - truncate_to_second("posted_at")).cast("bigint")
    return find_skipped_posts(
        plan, inputs["fetched_posts"], read_post_versions(inputs)
    ).select(
        *ARCHIVED_POST_KEY,
        F.col("posted_at").alias("created_at"),
        seconds_behind.alias("seconds_behind"),
    )


def backfill_late_posts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the late-arriving posts that collection skipped to the archive, and return them.

    The backfill is idempotent and leaves high-water marks unchanged.
    """
    inputs = Inputs(
        spark, input_dir, output_dir or new_shared_path(spark, "collection")
    )
    snapshot = CatalogSnapshot.of(inputs)
    plan = plan_targets(inputs, snapshot.entries)
    archived_posts = read_post_versions(inputs)
    skipped_posts = materialize(
        find_skipped_posts(
            plan, inputs["fetched_posts"], archived_posts, list(POST_RECORD_SCHEMA)
        )
    )
    append_archive_layer(
        inputs.archive,
        snapshot,
        skipped_posts,
        opened=skipped_posts.select(*TARGET_KEY).limit(0),
    )
    return inputs.archive.copies().filter("age = 0").selectExpr(*POST_SUMMARY_COLUMNS)
