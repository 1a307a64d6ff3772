"""Keyword matching of posts against the top three voter concerns of each election year."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.text import keyword_matcher, matches_keyword
from hustings.operators.joins import skew_join
from hustings.plans.loading.typed import TypedTables

KEYWORD_COLUMNS = {1: "preoccupation1", 2: "preoccupation2", 3: "preoccupation3"}
CONCERN_FLAGS = {number: f"concern_{number}" for number in KEYWORD_COLUMNS}


def with_concern_flags(posts: DataFrame, elections: DataFrame) -> DataFrame:
    """Add ``concern_1`` to ``concern_3``: whether ``content`` matches each keyword of its year.

    Flags are computed at read time to keep the post text out of downstream shuffles.
    """
    matchers = elections.select(
        F.col("annee").alias("_year"),
        *(keyword_matcher(name).alias(name) for name in KEYWORD_COLUMNS.values()),
    )
    with_year = posts.withColumn("_year", F.year("publication_date").cast("bigint"))
    with_matchers = skew_join(with_year, matchers, ["_year"], "left", ["tweet_id"])
    flags = (
        matches_keyword("_upper", name).alias(CONCERN_FLAGS[number])
        for number, name in KEYWORD_COLUMNS.items()
    )
    return with_matchers.withColumn("_upper", F.upper("content")).select(
        *posts.columns, *flags
    )


def get_posts_with_concern_flags(
    tables: TypedTables, *columns: str, years: DataFrame | None = None
) -> DataFrame:
    """Return ``tweet_id``, ``columns`` and concern flags for at least the posts in ``years``."""
    add_flags = partial(with_concern_flags, elections=tables.elections)
    return tables.posts([*columns, *CONCERN_FLAGS.values()], add_flags, years)


def concern_posts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per post and voter concern of its year whose keyword matches the text."""
    tables = TypedTables(spark, input_dir)
    posts = get_posts_with_concern_flags(tables, "author_id", "publication_date")
    concerns = F.array(
        *(F.when(F.col(flag), number) for number, flag in CONCERN_FLAGS.items())
    )
    matches = posts.select(
        "tweet_id",
        "author_id",
        F.year("publication_date").cast("bigint").alias("annee"),
        F.explode(F.array_compact(concerns)).alias("concern"),
    )
    keyword = F.elt("concern", *KEYWORD_COLUMNS.values()).alias("keyword")
    with_keywords = skew_join(
        matches, tables.elections, ["annee"], "inner", ["tweet_id"]
    )
    return with_keywords.select("tweet_id", "concern", "annee", keyword, "author_id")
