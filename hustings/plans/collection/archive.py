"""Read, catalog and compact the post archive: the original files plus incremental layers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.parsing import (
    archive_account,
    archive_period,
    parse_id,
    parse_instant,
)
from hustings.operators.copies import keep_first
from hustings.plans.collection.roster import TARGET_KEY
from hustings.plans.loading.posts import ARCHIVE_ORDER, normalize_archived_posts
from hustings.sources.archive import ARCHIVED_POST_SCHEMA, ArchiveStore
from hustings.sources.inputs import Inputs
from hustings.sources.schemas import POST_RECORD_SCHEMA
from hustings.sources.workspace import new_shared_path, materialize

ARCHIVED_POST_KEY = (*TARGET_KEY, "tweet_id")
POST_SUMMARY_COLUMNS = (
    *ARCHIVED_POST_KEY,
    "posted_at AS created_at",
    "text",
    "public_metrics.like_count",
)
CATALOG_VALUE_COLUMNS = ("has_archive", "has_posts", "newest")


def filter_archive_rows(df: DataFrame) -> DataFrame:
    """Keep rows whose ``file_name`` names an archive, adding its ``account`` and ``period``."""
    key_columns = {
        "account": archive_account("file_name"),
        "period": archive_period("file_name"),
    }
    return df.withColumns(key_columns).filter("account IS NOT NULL")


def merge_catalogs(*catalogs: DataFrame) -> DataFrame:
    """Merge catalogs by target. Values only ever increase, so the merge is idempotent."""
    entries = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), catalogs
    )
    return entries.groupBy(*TARGET_KEY).agg(
        *(F.max(name).alias(name) for name in CATALOG_VALUE_COLUMNS)
    )


def build_catalog(inputs: Inputs, listing: str = "archive_files") -> DataFrame:
    """Return ``has_archive``, ``has_posts`` and the ``newest`` post time per account and period.

    ``listing`` names the input that lists the existing files. A flag that is not true may be null.
    The original posts are scanned only if their files have changed since the catalog was stored.
    """
    listed_files = filter_archive_rows(
        inputs.original(listing).selectExpr("file_name", "true AS has_archive")
    )
    stored_catalogs = (
        [inputs.archive.table("catalog")] if inputs.archive.exists() else []
    )
    if stored_catalogs and inputs.archive.stamp() == inputs.posts_stamp:
        return merge_catalogs(listed_files, *stored_catalogs)
    file_stats = (
        inputs.original("posts")
        .groupBy("file_name")
        .agg(
            F.max(parse_id("id").isNotNull()).alias("has_posts"),
            F.max(parse_instant("created_at")).alias("newest"),
        )
    )
    return merge_catalogs(
        filter_archive_rows(file_stats), listed_files, *stored_catalogs
    )


class CatalogSnapshot(NamedTuple):
    """A catalog to be stored, with the stamp of the original files it was built from."""

    stamp: int
    entries: DataFrame

    @classmethod
    def of(cls, inputs: Inputs, listing: str = "archive_files") -> CatalogSnapshot:
        # Read the stamp first, so a file that arrives mid-scan is detected as a change next time.
        return cls(inputs.posts_stamp, materialize(build_catalog(inputs, listing)))


def read_post_versions(inputs: Inputs) -> DataFrame:
    """Return every archived version of each post with its layer's ``age`` (null for originals)."""
    original_posts = filter_archive_rows(
        normalize_archived_posts(inputs.original("posts"))
    ).selectExpr("*", "int(NULL) AS age", "int(NULL) AS run", "1L AS n_copies")
    if inputs.archive.exists():
        return original_posts.unionByName(
            inputs.archive.copies(), allowMissingColumns=True
        )
    return original_posts


def get_latest_posts(
    versions: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate posts within each archive, preferring the newest layer, then the first file.

    ``extra_aggs`` are aggregates computed over all versions of a post.
    """
    flagged_versions = versions.withColumn("is_original", F.col("age").isNull())
    return keep_first(
        flagged_versions,
        ARCHIVED_POST_KEY,
        ["is_original", "age", *ARCHIVE_ORDER],
        columns,
        *extra_aggs,
    )


def read_archive(store: ArchiveStore, account: int, period: str) -> DataFrame:
    """Return the stored 16-field records for an account and period; empty if it has no archive."""
    versions = store.copies(account, period)
    return keep_first(versions, ["tweet_id"], ["age"], list(POST_RECORD_SCHEMA)).drop(
        "tweet_id"
    )


def compact_archive(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the archive with posts deduplicated per account and period.

    This merges the files stored under an account's former usernames and all collection runs so
    far. Returns the new archive as read back, with the number of copies merged into each post.
    """
    inputs = Inputs(spark, input_dir, output_dir or new_shared_path(spark, "archive"))
    snapshot = CatalogSnapshot.of(inputs, listing="posts")
    n_copies = F.expr("greatest(count_if(age IS NULL), max(n_copies)) AS n_copies")
    columns = [name for name in ARCHIVED_POST_SCHEMA if name != "n_copies"]
    posts = get_latest_posts(read_post_versions(inputs), columns, n_copies)
    inputs.archive.replace(posts, {"catalog": snapshot.entries}, snapshot.stamp)
    return inputs.archive.copies().selectExpr(*POST_SUMMARY_COLUMNS, "n_copies")
