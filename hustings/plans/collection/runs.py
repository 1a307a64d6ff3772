"""Collection runs: incrementally ingest each target's landed posts into the archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.parsing import format_instant, truncate_to_second
from hustings.plans.collection.archive import (
    POST_SUMMARY_COLUMNS,
    CatalogSnapshot,
    read_post_versions,
    build_catalog,
    get_latest_posts,
    merge_catalogs,
)
from hustings.plans.collection.planning import plan_targets, match_posts_to_targets
from hustings.plans.collection.roster import TARGET_KEY, find_untargeted_people
from hustings.sources.archive import ArchiveStore
from hustings.sources.inputs import Inputs
from hustings.sources.schemas import POST_RECORD_SCHEMA
from hustings.sources.workspace import new_shared_path, temporary_steps, materialize

_REPORT_COUNT_EXPRS = {
    "n_targets": "1",
    "n_first_time": "NOT has_archive",
    "n_accepted": "n_accepted",
    "n_grown": "n_accepted > 0",
    "n_without_posts": "n_accepted = 0 AND NOT has_posts",
}


def filter_accepted_posts(
    plan: DataFrame, fetched_posts: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return each target's fetched posts from ``resume_from`` to the end of its window.

    Posts after a gap are deferred until it is filled, as they would advance the high-water mark
    past the gap.
    """
    accept_condition = (
        "posted_at >= resume_from AND (posted_at >= gap_start) IS NOT TRUE"
    )
    return match_posts_to_targets(plan, fetched_posts, columns).filter(accept_condition)


def append_archive_layer(
    store: ArchiveStore,
    snapshot: CatalogSnapshot,
    posts: DataFrame,
    opened: DataFrame,
    **reports: DataFrame,
) -> None:
    """Write fetched ``posts`` as archive records, along with the updated catalog ``snapshot``.

    ``opened`` holds the targets collected for the first time.
    """
    post_entries = posts.select(
        *TARGET_KEY,
        F.lit(True).alias("has_posts"),
        truncate_to_second("posted_at").alias("newest"),
    )
    string_columns = {
        "id": F.col("id").cast("string"),
        "created_at": format_instant("created_at"),
    }
    records = posts.withColumns(string_columns).withColumn("n_copies", F.lit(1))
    new_target_entries = opened.withColumn("has_archive", F.lit(True))
    tables = {
        "catalog": merge_catalogs(snapshot.entries, new_target_entries, post_entries),
        **reports,
    }
    store.add(records, opened, tables, snapshot.stamp)


def build_run_report(plan: DataFrame, accepted_posts: DataFrame) -> DataFrame:
    """Aggregate the run's counts at each ``level``: target, period and total."""
    accepted_counts = accepted_posts.groupBy(*TARGET_KEY).agg(
        F.count("*").alias("n_accepted")
    )
    target_results = plan.join(accepted_counts, list(TARGET_KEY), "left").fillna(
        {"n_accepted": 0}
    )
    level_counts = target_results.selectExpr(
        """stack(3, 'target', account, period, 'period', NULL, period, 'total', NULL, NULL)
           AS (level, account, period)""",
        *(f"bigint({expr}) AS {name}" for name, expr in _REPORT_COUNT_EXPRS.items()),
    )
    # Ensure a total row exists even when the run has no targets.
    empty_total = plan.sparkSession.sql("SELECT 'total' AS level")
    report_rows = level_counts.unionByName(empty_total, allowMissingColumns=True)
    sum_exprs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _REPORT_COUNT_EXPRS
    )
    return report_rows.groupBy("level", *TARGET_KEY).agg(*sum_exprs)


@temporary_steps()
def collect(inputs: Inputs, batch: int | None = None) -> None:
    """Append a layer of accepted ``fetched_posts`` to the archive, for all targets or one batch.

    The layer's ``catalog`` registers every target, even those without posts. It is published
    atomically with the posts and the ``report`` and ``untargeted`` tables, so an interrupted run
    advances no high-water mark and is safe to retry.
    """
    snapshot = CatalogSnapshot.of(inputs)
    plan = materialize(plan_targets(inputs, snapshot.entries, batch))
    accepted_posts = materialize(
        filter_accepted_posts(plan, inputs["fetched_posts"], list(POST_RECORD_SCHEMA))
    )
    append_archive_layer(
        inputs.archive,
        snapshot,
        accepted_posts,
        plan.filter("NOT has_archive").select(*TARGET_KEY),
        report=build_run_report(plan, accepted_posts),
        untargeted=find_untargeted_people(
            inputs["candidats"], inputs["collection_targets"]
        ),
    )


def get_posts_with_origin(inputs: Inputs, *columns: str) -> DataFrame:
    """Return ``columns`` of each archived post and its ``origin`` relative to the latest run."""
    origin = F.expr(
        """CASE count_if(age = 0) WHEN 0 THEN 'stored' WHEN count(*) THEN 'new' ELSE 'refetched' END
           AS origin"""
    )
    return get_latest_posts(read_post_versions(inputs), columns, origin)


def collect_posts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch: int | None = None,
    roster: str | None = None,
    targets: str | None = None,
    pages: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Resume each target from its high-water mark and merge the landed posts into the archive.

    ``roster``, ``targets``, the landed ``pages`` and the original ``archive`` files are read from
    ``input_dir`` unless given. Returns the full updated archive; ``origin`` indicates whether a
    post was already ``stored``, is ``new`` in this run, or was ``refetched`` and replaced.
    """
    list_paths = {"candidats": roster, "collection_targets": targets}
    output_dir = output_dir or new_shared_path(spark, "collection")
    inputs = Inputs(
        spark, input_dir, output_dir, **list_paths, fetched_posts=pages, posts=archive
    )
    collect(inputs, batch)
    posts = get_posts_with_origin(inputs, "posted_at", "text", "public_metrics")
    return posts.selectExpr(*POST_SUMMARY_COLUMNS, "origin")


def collection_report(
    spark: SparkSession, input_dir: str, collection_dir: str | None = None
) -> DataFrame:
    """Dry-run a collection and return its counts per target, per period and in total."""
    inputs = Inputs(spark, input_dir, collection_dir)
    plan = materialize(plan_targets(inputs, build_catalog(inputs)))
    return build_run_report(plan, filter_accepted_posts(plan, inputs["fetched_posts"]))
