"""Uniform access to typed reference tables and posts, whether or not a load has been run."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.joins import skew_join
from hustings.plans.loading.database import open_database
from hustings.plans.loading.lists import parse_list
from hustings.plans.loading.posts import (
    ARCHIVE_ORDER,
    normalize_archived_posts,
    deduplicate_archived_posts,
)
from hustings.sources.inputs import Inputs
from hustings.sources.tables import YEAR_COLUMN
from hustings.sources.workspace import materialize

# Timestamps have four-digit years, which a UTC offset can shift by one.
_VALID_YEAR_RANGE = (0, 10_000)


class TypedTables:
    """Reader for a directory's posts and its reference tables, e.g. ``tables["candidats"]``.

    For a load's output directory, it reads the stored tables, which exclude rejected rows.
    Otherwise it parses the raw inputs on read and rejects nothing.
    """

    def __init__(
        self, spark: SparkSession, folder: str, collection_dir: str | None = None
    ):
        database = open_database(spark, folder)
        self._stored = database.read() if database.exists() else None
        self._raw = Inputs(spark, folder, collection_dir)
        self._lists = dict(self._stored or {})
        self._by_authors: Column | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._lists:
            self._lists[name] = parse_list(name, self._raw[name])
        return self._lists[name]

    @property
    def elections(self) -> DataFrame:
        return self["contexte_elections"]

    def of_accounts(self, account_ids: Sequence[int | None]) -> TypedTables:
        """Return a view limited to posts with any record by one of a small set of ``account_ids``."""
        filtered_tables = copy(self)
        filtered_tables._by_authors = F.col("author_id").isin(list(account_ids))
        return filtered_tables

    def posts(
        self,
        columns: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        years_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``tweet_id`` and ``columns`` for each post.

        ``transform`` adds derived columns before raw records are deduplicated, so its inputs, such
        as the post text, do not have to be shuffled. Pass a single-column ``years_df`` to prune the
        stored posts to those years.
        """
        if self._stored:
            posts_df = self._stored["tweets"]
            if years_df is not None:
                valid_years_df = (
                    years_df.toDF(YEAR_COLUMN)
                    .filter(F.col(YEAR_COLUMN).between(*_VALID_YEAR_RANGE))
                    .distinct()
                )
                posts_df = posts_df.filter(
                    F.col(YEAR_COLUMN).isin(
                        [year for (year,) in valid_years_df.collect()]
                    )
                )
            if self._by_authors is not None:
                posts_df = posts_df.filter(self._by_authors)
            return transform(posts_df).select("tweet_id", *columns)
        records_df = normalize_archived_posts(self._raw["posts"])
        if self._by_authors is not None:
            # Duplicates may have different authors, so deduplicate over all records of matching posts.
            matching_ids_df = materialize(
                records_df.filter(self._by_authors).select("tweet_id").distinct()
            )
            records_df = skew_join(
                records_df, matching_ids_df, ["tweet_id"], "left_semi", ARCHIVE_ORDER
            )
        return deduplicate_archived_posts(transform(records_df), columns)
