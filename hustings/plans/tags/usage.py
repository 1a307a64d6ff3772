"""Hashtag frequency and co-occurrence reports. All matching is case-insensitive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.text import hashtags
from hustings.operators.cooccurrence import find_frequent_pairs
from hustings.plans.loading.posts import (
    normalize_archived_posts,
    deduplicate_archived_posts,
)
from hustings.sources.inputs import Inputs

MIN_SHARED_POSTS = 2


def get_tagged_posts(records_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``tweet_id``, ``columns`` and the ``tags`` array for each deduplicated archived post."""
    tagged_df = normalize_archived_posts(records_df).withColumn(
        "tags", hashtags("entities")
    )
    return deduplicate_archived_posts(tagged_df, [*columns, "tags"])


def explode_tags(posts_df: DataFrame, *columns: str) -> DataFrame:
    """Explode ``tags`` into one row per post and distinct ``tag``, with ``tweet_id`` and ``columns``."""
    return posts_df.select(
        "tweet_id", *columns, F.explode(F.array_distinct("tags")).alias("tag")
    )


def post_tag_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each post with its upper-cased hashtags, preserving order and duplicates."""
    return get_tagged_posts(Inputs(spark, input_dir)["posts"])


def tag_occurrences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count hashtag occurrences per archive file, without deduplicating records or tags."""
    records_df = Inputs(spark, input_dir)["posts"]
    exploded_df = records_df.select(
        "file_name", F.explode(hashtags("entities")).alias("tag")
    )
    return exploded_df.groupBy("file_name", "tag").agg(
        F.count("*").alias("occurrences")
    )


def tag_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find campaign themes: tag pairs co-occurring in at least two posts, with Jaccard similarity."""
    posts_df = get_tagged_posts(Inputs(spark, input_dir)["posts"])
    return find_frequent_pairs(posts_df, "tags", MIN_SHARED_POSTS).selectExpr(
        "a AS tag_a",
        "b AS tag_b",
        "n_both",
        "n_a",
        "n_b",
        "n_both / (n_a + n_b - n_both) AS jaccard",
    )
