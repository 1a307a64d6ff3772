"""Incremental maintenance of the stored post aggregates, without a full re-extraction.

A new version of a post replaces the old one, so sums and maxima can decrease and cannot be updated
additively. Instead, each campaign stores daily partial aggregates. An update retracts the totals
of the affected days, recomputes them from those days' posts, and merges them with the rest.
Posts from an account's other days are never read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.frames import run_concurrently
from hustings.operators.joins import skew_join
from hustings.plans.features.candidacies import (
    CAMPAIGN_KEY,
    get_distinct_campaigns,
    join_candidacies,
)
from hustings.plans.features.concerns import CONCERN_FLAGS, with_concern_flags
from hustings.plans.features.table import (
    AGGREGATE_COLUMNS,
    FACT_COLUMNS,
    FEATURE_COUNTERS,
    join_aggregates_from_totals,
)
from hustings.plans.features.windows import (
    ACCOUNT_ELECTION_KEY,
    CAMPAIGN_DAYS,
    WINDOWS,
    roll_up_window_totals,
    join_posts_to_elections,
    compute_window_totals,
)
from hustings.plans.loading.posts import (
    ARCHIVE_ORDER,
    FETCH_ORDER,
    normalize_archived_posts,
    normalize_fetched_posts,
    deduplicate_archived_posts,
    deduplicate_fetched_posts,
)
from hustings.plans.loading.typed import TypedTables
from hustings.session import defaults
from hustings.sources import lookups
from hustings.sources.inputs import Inputs
from hustings.sources.tables import KeyedTable
from hustings.sources.workspace import new_shared_path, temporary_steps, materialize

_STORED_FACT_COLUMNS = (*FACT_COLUMNS, *CONCERN_FLAGS.values())
_DATE_COLUMN = "publication_date"
_ACCOUNT_DAY_KEY = ("author_id", _DATE_COLUMN)
# Leaves enough bits in a 64-bit long to encode any date in the years 1 to 9999.
_ACCOUNT_BITS = 40


@dataclass(frozen=True)
class AggregateUpdate:
    """The rows to upsert into each table of an :class:`AggregateStore`."""

    facts: DataFrame
    day_posts: DataFrame
    day_totals: DataFrame
    aggregates: DataFrame


class AggregateStore:
    """Stores the 42 aggregates per person and election, assuming fixed reference ``tables``.

    A fetched version supersedes any archived or previously fetched one; among archived versions
    the first takes precedence. The result is therefore independent of the order of updates.

    Post facts are stored twice, for lookups by post and by account and day. Daily totals are
    stored as one row per account and election, covering at most a year and three weeks.
    """

    def __init__(self, spark: SparkSession, tables: TypedTables, folder: str):
        self._elections = tables.elections
        self._campaigns = get_distinct_campaigns(join_candidacies(tables))
        self._facts = KeyedTable(spark, f"{folder}/post_facts", ["tweet_id"])
        self._day_posts = KeyedTable(
            spark, f"{folder}/posts_by_day", ["account_day", "tweet_id"]
        )
        self._day_totals = KeyedTable(
            spark, f"{folder}/day_totals", ACCOUNT_ELECTION_KEY
        )
        self.table = KeyedTable(
            spark, f"{folder}/post_aggregates", CAMPAIGN_KEY, "id_twitter"
        )

    def start_from(self, records: DataFrame) -> None:
        """Bootstrap the store from archive records, unless it is already initialized."""
        if not self.table.exists():
            self._facts.replace(self._archived(records))
            posts = _add_day_sort_key(self._facts.read())
            run_concurrently(
                [
                    partial(self._day_posts.replace, posts),
                    partial(self._day_totals.replace, self._totals_by_day(posts)),
                ]
            )
            totals = _roll_up_campaign_totals(self._day_totals.read())
            self.table.replace(
                join_aggregates_from_totals(self._campaigns, totals, "left")
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("id_twitter")

    def update_for_records(self, records: DataFrame) -> AggregateUpdate:
        return self._update(self._archived(records))

    def update_for_fetch(self, fetched_posts: DataFrame) -> AggregateUpdate:
        post_versions = with_concern_flags(
            normalize_fetched_posts(fetched_posts), self._elections
        )
        facts = deduplicate_fetched_posts(
            post_versions, [*_STORED_FACT_COLUMNS, *FETCH_ORDER]
        )
        return self._update(
            facts.selectExpr(
                "*", "string(NULL) AS file_name", "bigint(NULL) AS file_pos"
            )
        )

    def apply(self, update: AggregateUpdate) -> None:
        """Upsert ``update``, writing facts last so that a retry recomputes the same update."""
        run_concurrently(
            [
                partial(self.table.upsert, update.aggregates),
                partial(self._day_totals.upsert, update.day_totals),
                partial(self._day_posts.upsert, update.day_posts),
            ]
        )
        self._facts.upsert(update.facts)

    def _archived(self, records: DataFrame) -> DataFrame:
        post_versions = with_concern_flags(
            normalize_archived_posts(records), self._elections
        )
        return deduplicate_archived_posts(
            post_versions, [*_STORED_FACT_COLUMNS, *ARCHIVE_ORDER]
        ).selectExpr(
            "*", "CAST(NULL AS timestamp_ntz) AS fetched_at", "bigint(NULL) AS page_id"
        )

    def _update(self, incoming: DataFrame) -> AggregateUpdate:
        incoming = materialize(incoming)
        stored_facts = self._facts.around(incoming).select(
            "tweet_id", F.struct("*").alias("old")
        )
        changes = materialize(
            incoming.join(stored_facts, "tweet_id", "left").filter(
                _supersedes_stored_version()
            )
        )
        new_versions = _add_day_sort_key(changes)
        old_versions = _add_day_sort_key(changes.select("old.*"))
        affected_days = materialize(
            new_versions.union(old_versions)
            .select("account_day", *_ACCOUNT_DAY_KEY)
            .distinct()
        )

        stored_posts = self._day_posts.around(affected_days)
        stored_posts = skew_join(
            stored_posts, affected_days, _ACCOUNT_DAY_KEY, "left_semi", ["tweet_id"]
        )
        posts = stored_posts.join(changes, "tweet_id", "left_anti").unionByName(
            new_versions
        )
        day_totals = materialize(
            self._with_days_replaced(affected_days, self._totals_by_day(posts))
        )
        campaigns = self.table.around(day_totals).select(*CAMPAIGN_KEY, "id_twitter")
        aggregates = join_aggregates_from_totals(
            campaigns, _roll_up_campaign_totals(day_totals), "inner"
        )

        # If a post's account or day changed, leave a tombstone (null facts) under its old key.
        key = ["account_day", "tweet_id"]
        tombstones = old_versions.select(key).join(
            new_versions.select(key), key, "left_anti"
        )
        day_posts = new_versions.unionByName(tombstones, allowMissingColumns=True)
        return AggregateUpdate(changes.drop("old"), day_posts, day_totals, aggregates)

    def _totals_by_day(self, posts: DataFrame) -> DataFrame:
        totals = compute_window_totals(
            posts, self._elections, WINDOWS, FEATURE_COUNTERS, _DATE_COLUMN
        )
        days = F.collect_list(F.struct(totals.drop(*ACCOUNT_ELECTION_KEY).columns))
        return totals.groupBy(*ACCOUNT_ELECTION_KEY).agg(days.alias("days"))

    def _with_days_replaced(
        self, affected_days: DataFrame, new_totals: DataFrame
    ) -> DataFrame:
        """Return affected campaigns' daily totals, using ``new_totals`` for ``affected_days``."""
        key = list(ACCOUNT_ELECTION_KEY)
        campaign_days = join_posts_to_elections(
            affected_days, self._elections, CAMPAIGN_DAYS, "account_day"
        )
        retractions = campaign_days.groupBy(key).agg(
            F.collect_list(_DATE_COLUMN).alias("withdrawn")
        )
        stored_totals = self._day_totals.around(
            affected_days.select(F.col("author_id").alias("id_twitter"))
        )
        joined = retractions.join(stored_totals, key, "left").join(
            new_totals.toDF(*key, "fresh"), key, "left"
        )
        unchanged_days_expr = (
            f"filter(days, one -> NOT array_contains(withdrawn, one.{_DATE_COLUMN}))"
        )
        return joined.selectExpr(
            *key, f"flatten(array_compact(array({unchanged_days_expr}, fresh))) AS days"
        )


def _add_day_sort_key(facts: DataFrame) -> DataFrame:
    """Drop posts without an author or date and add a sort key on day, then account hash.

    This clusters a batch's days together in the store, regardless of how many accounts it has.
    """
    day_bits = F.shiftleft(F.unix_date(_DATE_COLUMN).cast("long"), _ACCOUNT_BITS)
    account_hash = F.shiftrightunsigned(F.xxhash64("author_id"), 64 - _ACCOUNT_BITS)
    account_day = (day_bits + account_hash).alias("account_day")
    return facts.dropna(subset=_ACCOUNT_DAY_KEY).select(
        account_day, "tweet_id", *_STORED_FACT_COLUMNS
    )


def _roll_up_campaign_totals(day_totals: DataFrame) -> DataFrame:
    return roll_up_window_totals(
        day_totals.select(*ACCOUNT_ELECTION_KEY, F.inline_outer("days")), _DATE_COLUMN
    )


def _supersedes_stored_version() -> Column:
    def sort_key(prefix: str, order_columns: tuple[str, ...]) -> Column:
        return F.struct(*(f"{prefix}{name}" for name in order_columns))

    # Nulls sort first within a struct, so a never-fetched version precedes every fetched one.
    new_fetch = sort_key("", FETCH_ORDER)
    old_fetch = sort_key("old.", FETCH_ORDER)
    earlier_in_archive = sort_key("", ARCHIVE_ORDER) < sort_key("old.", ARCHIVE_ORDER)
    return (
        F.col("old").isNull()
        | (new_fetch > old_fetch)
        | ((new_fetch == old_fetch) & earlier_in_archive)
    )


def refresh_features_incremental(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored aggregates after a fetch, recomputing only the affected days.

    The store is bootstrapped from the archive if it does not exist. Returns all stored rows, with
    ``changed`` flagging those in which this run modified an aggregate.
    """
    inputs = Inputs(spark, input_dir)
    tables = TypedTables(spark, input_dir)
    store = AggregateStore(
        spark, tables, output_dir or new_shared_path(spark, "aggregates")
    )
    store.start_from(inputs["posts"])
    aggregate_struct = F.expr(f"struct({', '.join(AGGREGATE_COLUMNS)})")
    before = store.read().select(*CAMPAIGN_KEY, aggregate_struct.alias("before"))
    with temporary_steps(), defaults(spark, lookups.LOOKUP_SETTINGS):
        store.apply(store.update_for_fetch(inputs["fetched_posts"]))
    comparison = store.read().join(before, list(CAMPAIGN_KEY))
    return comparison.withColumn("changed", aggregate_struct != F.col("before")).drop(
        "before"
    )
