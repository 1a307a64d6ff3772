"""Aggregates over the last three weeks of a campaign, by day, party and district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.operators.joins import skew_join
from hustings.operators.ordering import with_exclusive_prefix_sum
from hustings.plans.features.candidacies import (
    CAMPAIGN_KEY,
    PARTY_KEY,
    get_distinct_campaigns,
    join_candidacies,
)
from hustings.plans.features.windows import (
    ACCOUNT_ELECTION_KEY,
    CAMPAIGN_DAYS,
    join_posts_to_elections,
)
from hustings.plans.loading.typed import TypedTables
from hustings.sources.workspace import checkpoint_rows

RACE_KEY = ("annee_election", "code_circonscription")


def _aggregate_campaign_activity(tables: TypedTables, *group_columns: str) -> DataFrame:
    """Aggregate campaign posts, likes and reposts by account, election and ``group_columns``."""
    posts = tables.posts(
        ["author_id", "publication_date", "like_counts", "retweet_counts"]
    )
    return (
        join_posts_to_elections(posts, tables.elections, CAMPAIGN_DAYS)
        .filter(F.col("days_before").between(0, CAMPAIGN_DAYS))
        .groupBy(*ACCOUNT_ELECTION_KEY, *group_columns)
        .agg(
            F.count("*").alias("nb_tweets"),
            F.sum("like_counts").alias("sum_likes"),
            F.max("like_counts").alias("max_likes"),
            F.sum("retweet_counts").alias("sum_retweets"),
        )
    )


def countdown_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each campaign's cumulative aggregates as of its last 21 days and election day.

    Rows are point-in-time: none uses a later post, so they show how early a forecast was possible.
    """
    tables = TypedTables(spark, input_dir)
    days_before = F.explode(F.sequence(F.lit(CAMPAIGN_DAYS), F.lit(0))).alias(
        "days_before"
    )
    campaigns = get_distinct_campaigns(
        join_candidacies(tables), "date_premier_tour"
    ).dropna()
    daily_activity = skew_join(
        campaigns.select("*", days_before),
        _aggregate_campaign_activity(tables, "days_before"),
        [*ACCOUNT_ELECTION_KEY, "days_before"],
        "left",
        CAMPAIGN_KEY,
    )
    cumulative_window = Window.partitionBy(*CAMPAIGN_KEY).orderBy(F.desc("days_before"))
    agg_funcs = {
        "nb_tweets": F.sum,
        "sum_likes": F.sum,
        "max_likes": F.max,
        "sum_retweets": F.sum,
    }
    return daily_activity.select(
        *CAMPAIGN_KEY,
        "days_before",
        F.date_sub("date_premier_tour", "days_before").alias("as_of"),
        *(
            F.coalesce(func(name).over(cumulative_window), F.lit(0)).alias(name)
            for name, func in agg_funcs.items()
        ),
    )


def party_engagement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each party's candidacy and seat counts with its campaign posts, likes and reposts.

    An account is counted once per party, even if several of its candidacies share it.
    """
    tables = TypedTables(spark, input_dir)
    party_accounts = (
        join_candidacies(tables)
        .groupBy(*PARTY_KEY, "id_twitter")
        .agg(F.count("*").alias("stood"), F.count_if("resultat_election").alias("won"))
    )
    with_activity = skew_join(
        party_accounts,
        _aggregate_campaign_activity(tables),
        ACCOUNT_ELECTION_KEY,
        "left",
        PARTY_KEY,
    )
    return with_activity.groupBy(*PARTY_KEY).agg(
        F.sum("stood").alias("n_candidacies"),
        F.sum("won").alias("n_winners"),
        F.count("id_twitter").alias("n_accounts"),
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("nb_tweets", "sum_likes", "sum_retweets")
        ),
    )


def district_popularity_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank each district's candidacies by campaign likes, alongside the election result.

    Ranks come from a range-partitioned prefix sum over each race's distinct like counts, so a
    skewed district code with a large share of the candidacies is not sorted by a single task.
    """
    tables = TypedTables(spark, input_dir)
    candidacies = join_candidacies(tables, "code_circonscription").dropna(
        subset=RACE_KEY
    )
    with_activity = skew_join(
        candidacies,
        _aggregate_campaign_activity(tables),
        ACCOUNT_ELECTION_KEY,
        "left",
        ["candidacy_id"],
    )
    candidacy_likes = checkpoint_rows(
        with_activity.selectExpr(
            "candidacy_id",
            *RACE_KEY,
            "coalesce(sum_likes, 0) AS likes",
            "resultat_election",
        )
    )
    likes_histogram = candidacy_likes.groupBy(*RACE_KEY, "likes").count()
    rank_offsets = with_exclusive_prefix_sum(
        likes_histogram, RACE_KEY, F.desc("likes"), "count", "ahead"
    )
    race_totals = candidacy_likes.groupBy(*RACE_KEY).agg(
        F.sum("likes").alias("race_likes")
    )
    ranked = skew_join(
        candidacy_likes, rank_offsets, [*RACE_KEY, "likes"], "inner", ["candidacy_id"]
    )
    return skew_join(
        ranked, race_totals, RACE_KEY, "inner", ["candidacy_id"]
    ).selectExpr(
        "candidacy_id",
        *RACE_KEY,
        "likes",
        "int(ahead + 1) AS likes_rank",
        "try_divide(likes, race_likes) AS likes_share",
        "resultat_election",
    )
