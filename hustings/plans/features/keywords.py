"""Concern keyword suggestions from the most distinctive words in each election year's posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.functions.text import distinct_words
from hustings.operators.joins import skew_join
from hustings.plans.features.concerns import CONCERN_FLAGS, with_concern_flags
from hustings.plans.loading.typed import TypedTables
from hustings.sources.workspace import materialize


def suggest_concern_keywords(
    spark: SparkSession, input_dir: str, top: int = 20
) -> DataFrame:
    """Return each election year's most distinctive words and their coverage by concern keywords.

    With p the share of the year's posts that contain a word, and q the smoothed share among all
    other posts, ``score`` is p ln(p/q): the word's contribution to the KL divergence from the rest.
    ``n_matched`` counts the word's posts that already match one of the year's current keywords.
    """
    tables = TypedTables(spark, input_dir)

    def add_text_features(posts: DataFrame) -> DataFrame:
        is_matched = F.expr(" OR ".join(CONCERN_FLAGS.values()))
        columns = {"is_matched": is_matched, "words": distinct_words("content")}
        return with_concern_flags(posts, tables.elections).withColumns(columns)

    posts = tables.posts(
        ["publication_date", "is_matched", "words"], add_text_features
    ).dropna()
    # Append an empty-string sentinel to every post, so that its count is the total post count.
    exploded_words = posts.selectExpr(
        "bigint(year(publication_date)) AS annee",
        "explode(array_append(words, '')) AS word",
        "is_matched",
    )
    word_counts = exploded_words.groupBy("annee", "word").agg(
        F.count("*").alias("n_posts"), F.count_if("is_matched").alias("n_matched")
    )
    n_other = F.sum("n_posts").over(Window.partitionBy("word")) - F.col("n_posts")
    word_counts = materialize(word_counts.withColumn("n_other", n_other))

    year_totals = word_counts.filter("word = ''").selectExpr(
        "annee", "n_posts AS own", "n_other AS others"
    )
    year_totals = materialize(year_totals.join(tables.elections, "annee", "left_semi"))
    p = F.col("n_posts") / F.col("own")
    q = (F.col("n_other") + 1) / (F.col("others") + 1)
    distinctive_words = skew_join(
        word_counts, year_totals, ["annee"], "inner", ["word"]
    ).filter(p > q)
    rank_window = Window.partitionBy("annee").orderBy(F.desc("score"), "word")
    return (
        distinctive_words.withColumn("score", p * F.log(p / q))
        .withColumn("word_rank", F.row_number().over(rank_window))
        .filter(F.col("word_rank") <= top)
        .select(
            "annee", "word", "word_rank", "n_posts", "n_other", "score", "n_matched"
        )
    )
