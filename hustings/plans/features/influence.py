"""Influence scores from the graph of mentions between candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.text import mentioned_accounts
from hustings.operators.joins import skew_join
from hustings.operators.pagerank import pagerank
from hustings.plans.loading.lists import get_roster_accounts
from hustings.plans.loading.posts import (
    normalize_archived_posts,
    deduplicate_archived_posts,
)
from hustings.sources.inputs import Inputs
from hustings.sources.workspace import checkpoint_rows


def build_mention_edges(records: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build edges whose ``weight`` is the number of posts by ``source`` that mention ``target``."""
    post_versions = normalize_archived_posts(records).withColumn(
        "targets", mentioned_accounts("entities")
    )
    edges = (
        deduplicate_archived_posts(post_versions, ["author_id", "targets"])
        .selectExpr("author_id AS source", "explode(targets) AS target")
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    edges = skew_join(
        edges, accounts.toDF("target"), ["target"], "left_semi", ["source"]
    )
    return skew_join(
        edges, accounts.toDF("source"), ["source"], "left_semi", ["target"]
    )


def mention_influence(
    spark: SparkSession, input_dir: str, iterations: int = 20
) -> DataFrame:
    """Return each roster account's mention count from other candidates and its PageRank score."""
    inputs = Inputs(spark, input_dir)
    accounts = get_roster_accounts(inputs["candidats"])
    edges = checkpoint_rows(build_mention_edges(inputs["posts"], accounts))
    mention_counts = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("mentions")
    )
    scores = pagerank(accounts.toDF("node"), edges, iterations)
    return scores.join(mention_counts, "node", "left").selectExpr(
        "node AS account", "coalesce(mentions, 0) AS mentions_in", "score"
    )
