"""Reconstruct pagination chains from fetched pages and find missing or incomplete pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.joins import skew_join
from hustings.operators.paths import find_shortest_paths
from hustings.plans.collection.planning import with_period
from hustings.sources.inputs import Inputs
from hustings.sources.workspace import materialize


def compute_page_positions(pages: DataFrame) -> DataFrame:
    """Return each page's ``first_page_id`` and ``page_number`` on the shortest chain leading to it.

    Tokens are the graph's nodes and pages its edges. Linking pages directly would cause a
    many-to-many join between the pages requested with a token and those that returned it.
    """

    def build_token_key(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.concat_ws(":", "account", column))

    edges = pages.select(
        "page_id",
        "account",
        build_token_key("page_token").alias("via"),
        build_token_key("next_token").alias("node"),
    )
    paths = find_shortest_paths(
        edges.dropna(subset="node").withColumnRenamed("page_id", "origin")
    )
    request_tokens = edges.selectExpr("page_id", "account", "via AS node").distinct()
    return skew_join(request_tokens, paths, ["node"], "left", ["page_id"]).selectExpr(
        "page_id",
        "account",
        "IF(node IS NULL, page_id, origin) AS first_page_id",
        "IF(node IS NULL, 1, int(length + 1)) AS page_number",
    )


def follow_page_chains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number the fetched pages by following their continuation tokens.

    A page unreachable from any first page gets nulls: an earlier one was lost and needs refetching.
    """
    return compute_page_positions(Inputs(spark, input_dir)["fetch_pages"])


def pages_to_refetch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the tokens to request again so that no chain has missing or incomplete pages.

    ``reason`` is ``lost`` if page ``page_id`` returned the token but no response for it was stored,
    and ``short`` if every response, the first being ``page_id``, is missing some of its posts.
    ``start_time`` and ``end_time`` give the window to request, if that page's posts identify it.

    A first page has no token. An incomplete one is listed until a later, complete first page for
    the account contains one of its posts, or any post if the incomplete page is empty.
    """
    inputs = Inputs(spark, input_dir)
    posts = inputs["fetched_posts"].selectExpr(
        "page_id", "id", "created_at AS posted_at"
    )
    post_counts = posts.groupBy("page_id").agg(F.expr("count(DISTINCT id) AS n"))
    pages = inputs["fetch_pages"].distinct().join(post_counts, "page_id", "left")
    pages = materialize(
        pages.withColumn("is_complete", F.expr("coalesce(n, 0) >= result_count"))
    )
    refetch_pages = materialize(
        _find_invalid_tokens(pages).union(_find_incomplete_first_pages(pages, posts))
    )

    windows = inputs["collection_windows"]
    affected_posts = skew_join(
        posts, refetch_pages.select("page_id"), ["page_id"], "left_semi", ["id"]
    )
    periods = (
        with_period(affected_posts, windows, "inner")
        .select("page_id", "period")
        .distinct()
    )
    spans = (
        skew_join(periods, windows, ["period"], "inner", ["page_id"])
        .groupBy("page_id")
        .agg(
            F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")
        )
    )
    return refetch_pages.join(spans, "page_id", "left").select(
        *refetch_pages.columns, "start_time", "end_time"
    )


def _find_invalid_tokens(pages: DataFrame) -> DataFrame:
    responses = pages.selectExpr(
        "account", "page_token", "page_id AS answer", "is_complete"
    )
    next_tokens = pages.selectExpr("account", "next_token AS page_token", "page_id")
    return (
        responses.unionByName(next_tokens, allowMissingColumns=True)
        .dropna(subset="page_token")
        .groupBy("account", "page_token")
        .agg(
            F.expr("IF(count(answer) = 0, 'lost', 'short') AS reason"),
            F.expr("coalesce(min(answer), min(page_id)) AS page_id"),
            F.expr("count_if(is_complete) AS n_complete"),
        )
        .filter("n_complete = 0")
        .drop("n_complete")
    )


def _find_incomplete_first_pages(pages: DataFrame, posts: DataFrame) -> DataFrame:
    first_pages = pages.filter("page_token IS NULL").withColumn(
        "turn", F.struct("fetched_at", "page_id")
    )
    # Match pages on the join key ``mark``: a post id, or an empty-string wildcard for any post.
    page_posts = skew_join(posts, first_pages, ["page_id"], "inner", ["id"])
    wildcard_pages = first_pages.filter("is_complete = (n IS NOT NULL)")
    page_columns = ["account", "page_id", "turn", "is_complete"]
    match_keys = page_posts.selectExpr(*page_columns, "string(id) AS mark").union(
        wildcard_pages.selectExpr(*page_columns, "''")
    )
    latest_complete = (
        match_keys.filter("is_complete")
        .groupBy("account", "mark")
        .agg(F.max("turn").alias("latest"))
    )
    matches = skew_join(
        match_keys, latest_complete, ["account", "mark"], "inner", ["page_id"]
    )
    return (
        first_pages.filter("NOT is_complete")
        .join(
            matches.filter("latest > turn").select("page_id").distinct(),
            "page_id",
            "left_anti",
        )
        .selectExpr("account", "page_token", "'short' AS reason", "page_id")
    )
