"""Streaming ingestion of fetched pages into the post and tag tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.text import hashtags
from hustings.operators.frames import run_concurrently
from hustings.operators.joins import with_membership_flag
from hustings.plans.loading.posts import (
    FETCH_ORDER,
    POST_COLUMNS,
    normalize_fetched_posts,
    deduplicate_fetched_posts,
)
from hustings.plans.tags.dictionary import (
    add_tags,
    build_tag_bridge,
    join_tag_dictionary,
    open_tag_store,
    flag_new_tags,
)
from hustings.plans.tags.usage import explode_tags
from hustings.sources.inputs import Inputs
from hustings.sources.tables import KeyedTable
from hustings.sources.workspace import checkpoint_rows, new_shared_path
from hustings.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def _upsert_latest_posts(table: KeyedTable, fetched: DataFrame) -> None:
    """Upsert the posts that are new or were fetched more recently than the stored version."""
    posts = deduplicate_fetched_posts(
        normalize_fetched_posts(fetched), [*POST_COLUMNS, *FETCH_ORDER]
    )
    if table.exists():
        fetch_order = F.struct(*FETCH_ORDER)
        stored_posts = table.around(fetched.select(F.col("id").alias("tweet_id")))
        stored_versions = stored_posts.select("tweet_id", fetch_order.alias("stored"))
        is_newer = F.col("stored").isNull() | (fetch_order > F.col("stored"))
        posts = (
            posts.join(stored_versions, "tweet_id", "left")
            .filter(is_newer)
            .drop("stored")
        )
    table.upsert(posts)


def stream_ingest_posts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return a table with the most recently fetched version of each post.

    Rows whose author is not in the roster are quarantined in ``output_dir/unknown_authors``.
    """
    inputs = Inputs(spark, input_dir)
    output_dir = output_dir or new_shared_path(spark, "ingest")
    posts = KeyedTable(spark, f"{output_dir}/landed_posts", ["tweet_id"])
    quarantine = KeyedTable(spark, f"{output_dir}/unknown_authors", ["id", "page_id"])
    authors = inputs["candidats"].selectExpr("id_twitter AS author_id")

    def process_batch(batch: DataFrame) -> None:
        flagged = checkpoint_rows(
            with_membership_flag(batch, authors, "is_known", ["id", "page_id"])
        )
        is_valid = F.col("is_known") | F.col("author_id").isNull()
        rejected = (
            flagged.filter(~is_valid).drop("is_known").dropDuplicates(["id", "page_id"])
        )
        run_concurrently(
            [
                partial(_upsert_latest_posts, posts, flagged.filter(is_valid)),
                partial(quarantine.upsert, rejected),
            ]
        )

    run_stream(
        inputs.stream("fetched_posts", pace.files_per_batch), posts, pace, process_batch
    )
    return posts.read().drop("page_id")


def stream_tag_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Add the hashtags of every fetched version of a post to the tag dictionary and bridge table.

    Returns the post-tag bridge table with each tag's text and whether it is new to the dictionary.
    """
    inputs = Inputs(spark, input_dir)
    output_dir = output_dir or new_shared_path(spark, "tags")
    tags = open_tag_store(spark, output_dir, inputs["known_tags"])
    bridge = KeyedTable(spark, f"{output_dir}/tweets_tags", ["tweet_id", "tag_id"])

    def process_batch(batch: DataFrame) -> None:
        post_tags = checkpoint_rows(batch.distinct())
        add_tags(tags, post_tags)
        bridge.upsert(build_tag_bridge(post_tags, tags.around(post_tags)))

    post_stream = inputs.stream("fetched_posts", pace.files_per_batch)
    tagged_posts = post_stream.select(
        F.col("id").alias("tweet_id"), hashtags("entities").alias("tags")
    )
    run_stream(explode_tags(tagged_posts), bridge, pace, process_batch)
    return join_tag_dictionary(
        bridge.read(), flag_new_tags(tags.read(), inputs["known_tags"])
    )
