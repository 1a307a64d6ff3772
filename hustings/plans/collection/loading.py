"""Run collection and loading as one job, with a per-target summary of the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.joins import skew_join
from hustings.plans.collection.archive import build_catalog
from hustings.plans.collection.planning import plan_targets, resume_from
from hustings.plans.collection.roster import TARGET_KEY
from hustings.plans.collection.runs import collect, get_posts_with_origin
from hustings.plans.loading.database import open_database, load
from hustings.sources.inputs import Inputs
from hustings.sources.stages import run_stages
from hustings.sources.workspace import new_shared_path


def collect_and_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    targets: str | None = None,
    pages: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Merge the fetched posts into the archive, then reload the seven tables from the full archive.

    ``targets``, the fetched ``pages`` and the original ``archive`` files are read from
    ``input_dir`` unless given. An interrupted run resumes where it stopped. Returns, per target,
    the total, new and loaded post counts, the likes on loaded posts, and the next resume point.
    """
    output_dir = output_dir or new_shared_path(spark, "collection")
    path_overrides = {
        "collection_targets": targets,
        "fetched_posts": pages,
        "posts": archive,
    }
    inputs = Inputs(spark, input_dir, output_dir, **path_overrides)
    tables = open_database(spark, output_dir)
    stages = {"collect": lambda: collect(inputs), "load": lambda: load(inputs, tables)}
    run_stages(
        spark, f"{output_dir}/collect_and_load", stages, collect=inputs.archive.version
    )

    loaded_posts = tables.read()["tweets"].selectExpr(
        "tweet_id", "like_counts", "true AS is_loaded"
    )
    posts = skew_join(
        get_posts_with_origin(inputs, "posted_at"),
        loaded_posts,
        ["tweet_id"],
        "left",
        TARGET_KEY,
    )
    target_stats = posts.groupBy(*TARGET_KEY).agg(
        F.count("*").alias("n_posts"),
        F.count_if(F.col("origin") == "new").alias("n_new"),
        F.max("posted_at").alias("last_post"),
        F.count("is_loaded").alias("n_loaded"),
        F.sum("like_counts").alias("sum_likes"),
    )
    return (
        plan_targets(inputs, build_catalog(inputs))
        .join(target_stats, list(TARGET_KEY), "left")
        .withColumn("newest", F.greatest("newest", "last_post"))
        .select(
            *TARGET_KEY,
            "n_posts",
            "n_new",
            "newest",
            resume_from(),
            "n_loaded",
            "sum_likes",
        )
        .fillna(0, ["n_posts", "n_new", "n_loaded", "sum_likes"])
    )
