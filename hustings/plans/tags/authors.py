"""Hashtag usage by candidate and by party."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.operators.joins import skew_join
from hustings.plans.features.candidacies import PARTY_KEY, join_candidacies
from hustings.plans.loading.typed import TypedTables
from hustings.plans.tags.usage import explode_tags, get_tagged_posts
from hustings.sources.inputs import Inputs
from hustings.sources.workspace import materialize


def posts_with_tags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every candidate with their posts and tags, or nulls where there are none.

    An outer join from the candidates would send all posts of a high-volume account to one task.
    To avoid that skew, inner join posts to candidates, then append the candidates with no posts.
    """
    inputs = Inputs(spark, input_dir)
    candidates_df = inputs["candidats"].selectExpr(
        "id AS id_candidat", "id_twitter AS author_id"
    )
    posts_df = materialize(
        get_tagged_posts(inputs["posts"], "author_id", "publication_date")
    )
    matched_df = skew_join(
        posts_df, candidates_df, ["author_id"], "inner", ["tweet_id"]
    ).select(
        "id_candidat",
        "tweet_id",
        "publication_date",
        F.explode_outer(F.array_distinct("tags")).alias("tag"),
    )
    authors_df = posts_df.select("author_id").distinct()
    unmatched_df = skew_join(
        candidates_df, authors_df, ["author_id"], "left_anti", ["id_candidat"]
    )
    return matched_df.unionByName(
        unmatched_df.select("id_candidat"), allowMissingColumns=True
    )


def top_tags_by_party(spark: SparkSession, input_dir: str, top: int = 10) -> DataFrame:
    """Return the ``top`` hashtags by post count for each party and election year.

    Counts are pre-aggregated per account before the join to parties, and Spark applies the rank
    limit within each task before the final shuffle, so no single task receives all of a party's tags.
    """
    inputs = Inputs(spark, input_dir)
    posts_df = get_tagged_posts(
        inputs["posts"], "author_id", "publication_date"
    ).selectExpr(
        "*",
        "author_id AS id_twitter",
        "bigint(year(publication_date)) AS annee_election",
    )
    join_keys = ["id_twitter", "annee_election"]
    account_counts_df = (
        explode_tags(posts_df, *join_keys).groupBy(*join_keys, "tag").count()
    )
    party_accounts_df = join_candidacies(TypedTables(spark, input_dir)).select(
        *PARTY_KEY, "id_twitter"
    )
    party_counts_df = (
        skew_join(
            account_counts_df,
            party_accounts_df.dropna().distinct(),
            join_keys,
            "inner",
            ["tag"],
        )
        .groupBy(*PARTY_KEY, "tag")
        .agg(F.sum("count").alias("n_posts"), F.count("*").alias("n_accounts"))
    )
    rank_window = Window.partitionBy(*PARTY_KEY).orderBy(F.desc("n_posts"), "tag")
    ranked_df = party_counts_df.withColumn("tag_rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("tag_rank") <= top).select(
        *PARTY_KEY, "tag_rank", "tag", "n_posts", "n_accounts"
    )
