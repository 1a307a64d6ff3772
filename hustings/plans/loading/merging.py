"""Merge scored legacy posts into the loaded post table so that the features include them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.joins import skew_join, with_membership_flag
from hustings.plans.features.candidacies import (
    CAMPAIGN_KEY,
    get_distinct_campaigns,
    join_candidacies,
)
from hustings.plans.features.table import AGGREGATE_COLUMNS, add_post_features
from hustings.plans.features.windows import ACCOUNT_ELECTION_KEY
from hustings.plans.loading.database import open_database, load
from hustings.plans.loading.legacy import SCORED_POST_COLUMNS, build_scored_posts
from hustings.plans.loading.typed import TypedTables
from hustings.sources.inputs import Inputs
from hustings.sources.tables import TableSet
from hustings.sources.workspace import new_shared_path, materialize

# Maximum lengths of the post table's string columns, in code points.
_MAX_LENGTHS = {"reply_settings": 30, "label": 10}


def merge(store: TableSet, posts: DataFrame) -> None:
    """Append the valid ``posts`` to the stored ``tweets`` table without modifying existing rows.

    Appended ids are tracked in ``legacy_tweets`` and skipped on later runs. Rejected posts are
    written to ``rejected_legacy_tweets`` with the reason ``invalid``, ``duplicate`` or ``orphan``.
    """
    tables = store.read()
    if "legacy_tweets" in tables:
        posts = posts.join(tables["legacy_tweets"], "tweet_id", "left_anti")
    authors = tables["candidats"].selectExpr("id_twitter AS author_id")
    posts = with_membership_flag(
        posts, tables["tweets"].select("tweet_id"), "is_stored", ["tweet_id"]
    )
    posts = with_membership_flag(posts, authors, "is_known", ["tweet_id"])
    too_long_expr = " OR ".join(
        f"length({name}) > {limit}" for name, limit in _MAX_LENGTHS.items()
    )
    reason_expr = f"""CASE WHEN {too_long_expr} THEN 'invalid'
                      WHEN is_stored THEN 'duplicate'
                      WHEN author_id IS NOT NULL AND NOT is_known THEN 'orphan' END AS reason"""
    validated = materialize(posts.selectExpr(*SCORED_POST_COLUMNS, reason_expr))
    accepted = validated.filter("reason IS NULL").drop("reason")
    store.change(
        appended={"tweets": accepted, "legacy_tweets": accepted.select("tweet_id")},
        replaced={"rejected_legacy_tweets": validated.filter("reason IS NOT NULL")},
    )


def merge_legacy_posts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    legacy: str | None = None,
) -> DataFrame:
    """Merge the legacy posts into the tables in ``output_dir`` and recompute the post aggregates.

    Legacy files are read from ``legacy`` if given, otherwise from ``input_dir``. If the tables do
    not exist yet, they are first loaded from ``input_dir``. Returns the 42 aggregates per candidate
    and election, plus the number of legacy posts that year and how many have a sentiment score.
    """
    output_dir = output_dir or new_shared_path(spark, "load")
    inputs = Inputs(spark, input_dir, legacy_files=legacy)
    store = open_database(spark, output_dir)
    if not store.exists():
        load(inputs, store)
    merge(store, build_scored_posts(inputs.parsed_legacy_files().records()))

    tables = TypedTables(spark, output_dir)
    # Only a merge appends to ``tweets``, so the appended rows are exactly those in ``legacy_tweets``.
    legacy_counts = (
        store.appended("tweets")
        .selectExpr("author_id", "bigint(year(publication_date))", "polarity")
        .toDF(*ACCOUNT_ELECTION_KEY, "polarity")
        .groupBy(*ACCOUNT_ELECTION_KEY)
        .agg(F.count("*").alias("n_legacy"), F.count("polarity").alias("n_scored"))
    )
    campaigns = get_distinct_campaigns(join_candidacies(tables))
    campaigns = skew_join(
        campaigns, legacy_counts, ACCOUNT_ELECTION_KEY, "left", CAMPAIGN_KEY
    ).select(*CAMPAIGN_KEY, "id_twitter", "n_legacy", "n_scored")
    features = add_post_features(campaigns, tables)
    return features.select(
        *CAMPAIGN_KEY, "n_legacy", "n_scored", *AGGREGATE_COLUMNS
    ).fillna(0)
