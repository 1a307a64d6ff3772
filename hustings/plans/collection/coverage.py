"""Check collection coverage of candidacies: zero posts can mean inactivity or missing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.frames import union_all
from hustings.operators.joins import skew_join, with_membership_flag
from hustings.plans.collection.archive import filter_archive_rows
from hustings.plans.collection.roster import TARGET_KEY
from hustings.plans.features.candidacies import join_candidacies
from hustings.plans.loading.lists import get_roster_accounts
from hustings.plans.loading.typed import TypedTables
from hustings.sources.inputs import Inputs


def _with_target(tables: TypedTables) -> DataFrame:
    """Return candidacies with the ``account`` and ``period`` their features are computed from."""
    candidacies = join_candidacies(tables)
    return candidacies.selectExpr(
        "*", "id_twitter AS account", "string(annee_election) AS period"
    )


def collection_coverage(
    spark: SparkSession, input_dir: str, collection_dir: str | None = None
) -> DataFrame:
    """Report the collection status of each candidacy's account in its election year.

    ``status`` is ``no_account``; ``collected``; ``no_posts`` if its archive exists but is empty;
    ``pending`` if it is a target not yet collected; or ``not_targeted``.
    """
    inputs = Inputs(spark, input_dir, collection_dir)
    file_counts = filter_archive_rows(inputs["posts"].groupBy("file_name").count())
    zero_count_columns = (*TARGET_KEY, "0L AS n_records")
    target_entries = union_all(
        [
            file_counts.selectExpr(
                *TARGET_KEY, "count AS n_records", "false AS is_listed"
            ),
            filter_archive_rows(inputs["archive_files"]).selectExpr(
                *zero_count_columns, "true AS is_listed"
            ),
            inputs["collection_targets"].selectExpr(
                *zero_count_columns, "false AS is_listed"
            ),
        ]
    )
    progress = target_entries.groupBy(*TARGET_KEY).agg(
        F.sum("n_records").alias("n_records"), F.max("is_listed").alias("is_listed")
    )
    candidacies = _with_target(TypedTables(spark, input_dir))
    return skew_join(
        candidacies, progress, TARGET_KEY, "left", ["candidacy_id"]
    ).selectExpr(
        "candidacy_id",
        "annee_election",
        "coalesce(n_records, 0) AS n_records",
        """CASE WHEN account IS NULL THEN 'no_account'
                WHEN n_records > 0 THEN 'collected'
                WHEN is_listed THEN 'no_posts'
                WHEN n_records = 0 THEN 'pending'
                ELSE 'not_targeted' END AS status""",
    )


def reconcile_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return discrepancies between the manually maintained target list and actual candidacies.

    ``problem`` is ``missing`` for an unlisted account with a candidacy in a year that has a window.
    A listed target can be flagged as ``unknown_account``, ``no_window``, or ``did_not_stand`` if
    the person was not a candidate that year, which wastes requests.
    """
    inputs = Inputs(spark, input_dir)
    candidacies = _with_target(TypedTables(spark, input_dir))
    expected_targets = (
        candidacies.selectExpr(*TARGET_KEY, "true AS stood").dropna().distinct()
    )
    listed_targets = (
        inputs["collection_targets"]
        .selectExpr(*TARGET_KEY, "true AS is_listed")
        .distinct()
    )
    targets = expected_targets.join(listed_targets, list(TARGET_KEY), "full")
    targets = with_membership_flag(
        targets, get_roster_accounts(inputs["candidats"]), "is_known", TARGET_KEY
    )
    periods = inputs["collection_windows"].select("period")
    problem_expr = """CASE WHEN is_listed IS NULL THEN IF(has_window, 'missing', NULL)
                      WHEN NOT is_known THEN 'unknown_account'
                      WHEN NOT has_window THEN 'no_window'
                      WHEN stood IS NULL THEN 'did_not_stand' END AS problem"""
    classified = with_membership_flag(
        targets, periods, "has_window", TARGET_KEY
    ).selectExpr(*TARGET_KEY, problem_expr)
    return classified.filter("problem IS NOT NULL")
