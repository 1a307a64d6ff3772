"""Build the post table by flattening nested records and deduplicating them by post id.

A post can be stored or fetched several times, with different counters. For archived posts the first
record is kept, unless a collection run has added a newer one. For fetched pages the latest is kept.
Callers pass the columns they need when deduplicating, because those columns have to be shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.parsing import parse_id, parse_instant
from hustings.operators.copies import keep_first, keep_last
from hustings.sources.delimited import CsvExport
from hustings.sources.inputs import Inputs
from hustings.sources.tables import KeyedTable
from hustings.sources.workspace import new_shared_path, materialize

POST_COLUMNS = (
    "tweet_id",
    "author_id",
    "publication_date",
    "like_counts",
    "reply_counts",
    "retweet_counts",
    "quote_counts",
    "reply_settings",
    "possibly_sensitive",
    "content",
)
COUNTERS = {
    "likes": "like_counts",
    "retweets": "retweet_counts",
    "replies": "reply_counts",
    "quotes": "quote_counts",
}
ARCHIVE_ORDER = ("file_name", "file_pos")
FETCH_ORDER = ("fetched_at", "page_id")


def _add_post_columns(
    records: DataFrame, tweet_id: Column, posted_at: Column
) -> DataFrame:
    return records.withColumns(
        {
            "tweet_id": tweet_id,
            "posted_at": posted_at,
            "publication_date": posted_at.cast("date"),
            "content": F.col("text"),
            "like_counts": F.col("public_metrics.like_count"),
            "reply_counts": F.col("public_metrics.reply_count"),
            "retweet_counts": F.col("public_metrics.retweet_count"),
            "quote_counts": F.col("public_metrics.quote_count"),
        }
    )


def normalize_archived_posts(records: DataFrame) -> DataFrame:
    """Add the post columns and ``posted_at`` (UTC), dropping archive records without a parseable id."""
    posts = _add_post_columns(records, parse_id("id"), parse_instant("created_at"))
    return posts.filter(F.col("tweet_id").isNotNull())


def normalize_fetched_posts(records: DataFrame) -> DataFrame:
    """Add the post columns and ``posted_at`` to fetched records."""
    return _add_post_columns(records, F.col("id"), F.col("created_at"))


def get_run_ordering(records: DataFrame) -> list[Column]:
    """Return the sort key that puts the latest collection run first, if there is a ``run`` column.

    It takes precedence over file name and position.
    """
    return (
        [F.expr("-coalesce(run, 0) AS precedence")] if "run" in records.columns else []
    )


def deduplicate_archived_posts(
    posts: DataFrame, columns: Sequence[str] = POST_COLUMNS
) -> DataFrame:
    """Return ``tweet_id`` and ``columns`` of each post's first record by latest run, file and position."""
    return keep_first(
        posts, ["tweet_id"], [*get_run_ordering(posts), *ARCHIVE_ORDER], columns
    )


def deduplicate_fetched_posts(
    posts: DataFrame, columns: Sequence[str] = POST_COLUMNS
) -> DataFrame:
    """Return ``tweet_id`` and ``columns`` of each post's most recently fetched record."""
    return keep_last(posts, ["tweet_id"], FETCH_ORDER, columns)


def open_post_store(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the post table that incremental jobs maintain in their output folder."""
    return KeyedTable(spark, f"{folder}/tweets", ["tweet_id"])


def merge_posts(store: KeyedTable, posts: DataFrame) -> DataFrame:
    """Upsert ``posts``, writing only those that are new or differ from the stored row.

    Returns the ``tweet_id`` and ``action`` (``inserted`` or ``updated``) of each written row.
    """
    posts = materialize(posts)
    row_struct = F.struct(*POST_COLUMNS)
    existing = store.matching(posts).select("tweet_id", row_struct.alias("stored"))
    new_or_changed = posts.join(existing, "tweet_id", "left").filter(
        ~row_struct.eqNullSafe(F.col("stored"))
    )
    action_expr = "IF(stored IS NULL, 'inserted', 'updated') AS action"
    changes = materialize(new_or_changed.selectExpr(*POST_COLUMNS, action_expr))
    store.upsert(changes.drop("action"))
    return changes.select("tweet_id", "action")


def flatten_posts(
    spark: SparkSession, input_dir: str, collection_dir: str | None = None
) -> DataFrame:
    """Flatten the archive into a table with one row per post."""
    return deduplicate_archived_posts(
        normalize_archived_posts(Inputs(spark, input_dir, collection_dir)["posts"])
    )


def upsert_posts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the fetched posts into the stored post table, avoiding a full reload.

    The table is initialized from the archive if it does not exist. Returns the merged table with
    each row's ``action``: ``inserted``, ``updated`` or ``unchanged``.
    """
    inputs = Inputs(spark, input_dir)
    store = open_post_store(spark, output_dir or new_shared_path(spark, "posts"))
    if not store.exists():
        store.replace(
            deduplicate_archived_posts(normalize_archived_posts(inputs["posts"]))
        )
    actions = merge_posts(
        store,
        deduplicate_fetched_posts(normalize_fetched_posts(inputs["fetched_posts"])),
    )
    return (
        store.read().join(actions, "tweet_id", "left").fillna({"action": "unchanged"})
    )


def export_post_text(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each post's raw timestamp and text to CSV files for external tools.

    Returns the data read back from ``output_dir/post_text``.
    """
    folder = f"{output_dir or new_shared_path(spark, 'export')}/post_text"
    export = CsvExport(spark, folder, {"Time": "string", "Text": "string"}, ",")
    normalized_posts = normalize_archived_posts(Inputs(spark, input_dir)["posts"])
    posts = deduplicate_archived_posts(normalized_posts, ["created_at", "text"])
    export.replace(posts.selectExpr("created_at AS Time", "text AS Text"))
    return export.read()
