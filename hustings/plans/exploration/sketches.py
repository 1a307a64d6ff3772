"""Approximate aggregates using mergeable sketches, which shuffle fixed-size summaries only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.parsing import parse_instant
from hustings.functions.text import hashtags
from hustings.operators.frames import unpivot_columns
from hustings.plans.features.table import AGGREGATE_COLUMNS, load_feature_table
from hustings.plans.loading.posts import (
    COUNTERS,
    normalize_archived_posts,
    deduplicate_archived_posts,
)
from hustings.sources.inputs import Inputs

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2 ** 14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION_BITS = 14
# With this many counters, the error in a tag's count is below 0.05% of all occurrences.
MAX_TRACKED_TAGS = 10_000
# Minimum estimated share to report; low enough to include every tag with a true share of 0.5%.
HEAVY_HITTER_SHARE = 0.004


def estimate_quantiles(
    df: DataFrame, group_columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the value count and ``estimate`` (an observed value) per group and percentile."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = df.groupBy(*group_columns).agg(
        F.count("*").alias("n_values"),
        F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    exploded_estimates = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    )
    return quantiles.select(
        *group_columns, "n_values", exploded_estimates.alias("percentile", "estimate")
    ).select(*group_columns, "percentile", "n_values", "estimate")


def _read_dated_records(spark: SparkSession, input_dir: str) -> DataFrame:
    return (
        Inputs(spark, input_dir)["posts"]
        .withColumn("post_date", parse_instant("created_at").cast("date"))
        .withColumn("tags", hashtags("entities"))
        .dropna(subset="post_date")
    )


def approx_engagement_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of likes, reposts, replies and quotes per post, by year."""
    post_versions = normalize_archived_posts(Inputs(spark, input_dir)["posts"])
    posts = deduplicate_archived_posts(
        post_versions, ["publication_date", *COUNTERS.values()]
    ).select(
        F.year("publication_date").alias("post_year"),
        *(F.col(column).alias(metric) for metric, column in COUNTERS.items()),
    )
    unpivoted = unpivot_columns(
        posts, list(COUNTERS), "bigint({})", "post_year"
    ).dropna()
    metric_values = unpivoted.withColumnRenamed("column_name", "metric")
    return estimate_quantiles(metric_values, ["post_year", "metric"], [50, 90, 99])


def approx_feature_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate six percentiles of each aggregate's non-zero values.

    Useful when the full survival curves are too large.
    """
    unpivoted = unpivot_columns(
        load_feature_table(spark, input_dir), AGGREGATE_COLUMNS, "bigint({})"
    )
    return estimate_quantiles(
        unpivoted.filter("value != 0"), ["column_name"], [10, 25, 50, 75, 90, 99]
    )


def approx_daily_distincts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count raw archive records per day and estimate the distinct posts, authors and tags."""

    def approx_distinct(column_name: str) -> Column:
        # Hash the values first because the HLL sketch ignores empty strings.
        hashed = F.when(F.col(column_name).isNotNull(), F.xxhash64(column_name))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, HLL_PRECISION_BITS))

    exploded_tags = _read_dated_records(spark, input_dir).select(
        "post_date", "id", "author_id", F.posexplode_outer("tags").alias("place", "tag")
    )
    return exploded_tags.groupBy("post_date").agg(
        F.expr("count_if(place IS NULL OR place = 0) AS n_records"),
        approx_distinct("id").alias("n_posts"),
        approx_distinct("author_id").alias("n_authors"),
        approx_distinct("tag").alias("n_tags"),
    )


def approx_frequent_tags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate counts for the hashtags with about 0.5% or more of a year's tag occurrences."""
    exploded_tags = _read_dated_records(spark, input_dir).select(
        F.year("post_date").alias("post_year"), F.explode("tags").alias("tag")
    )
    yearly_top_k = exploded_tags.groupBy("post_year").agg(
        F.count("*").alias("n_total"),
        F.expr(
            f"approx_top_k(tag, {round(2 / HEAVY_HITTER_SHARE)}, {MAX_TRACKED_TAGS}) AS leaders"
        ),
    )
    top_tags = yearly_top_k.select(
        "post_year", "n_total", F.inline("leaders").alias("tag", "estimate")
    )
    heavy_hitters = top_tags.filter(
        F.col("estimate") >= HEAVY_HITTER_SHARE * F.col("n_total")
    )
    return heavy_hitters.select("post_year", "tag", "n_total", "estimate")
