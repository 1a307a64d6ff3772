"""The exploration job, which profiles an exported feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hustings.plans.exploration.columns import (
    profile_columns,
    count_categories,
    find_null_cells,
)
from hustings.plans.exploration.distributions import (
    count_above_thresholds,
    compute_survival_curves,
)
from hustings.plans.features.candidacies import join_candidacies
from hustings.plans.features.table import (
    extract_feature_table,
    get_feature_export,
    add_post_features,
)
from hustings.plans.loading.typed import TypedTables
from hustings.sources.tables import TableSet
from hustings.sources.workspace import new_shared_path, materialize

PREVIEW_ROWS = 5


def preview_features(features: DataFrame) -> DataFrame:
    return features.orderBy("candidacy_id").limit(PREVIEW_ROWS)


def build_exploration_reports(features: DataFrame) -> dict[str, DataFrame]:
    """Build the six exploration reports for a feature table, keyed by name."""
    features = materialize(features)
    return {
        "column_profile": profile_columns(features.drop("candidacy_id")),
        "preview": preview_features(features),
        "category_counts": count_categories(features),
        "threshold_counts": count_above_thresholds(features),
        "survival_counts": compute_survival_curves(features),
        "missing_value_matrix": find_null_cells(features),
    }


def explore_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the feature export, write the exploration reports, and return the column profile.

    ``input_dir`` is the output directory of a feature extraction; if it holds raw inputs instead,
    the extraction runs first. Reports are written to ``output_dir/exploration``.
    """
    output_dir = output_dir or new_shared_path(spark, "exploration")
    export = get_feature_export(spark, input_dir)
    if export.exists():
        features = export.read()
    else:
        features = extract_feature_table(spark, input_dir, output_dir)
    reports = TableSet(spark, f"{output_dir}/exploration")
    reports.replace(build_exploration_reports(features))
    return reports.read()["column_profile"]


def feature_preview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first five rows of the feature table for a quick inspection.

    If no export exists, only the posts of those rows' accounts are aggregated.
    """
    export = get_feature_export(spark, input_dir)
    if export.exists():
        return preview_features(export.read())
    tables = TypedTables(spark, input_dir)
    preview_candidacies = materialize(preview_features(join_candidacies(tables)))
    accounts = [
        account for (account,) in preview_candidacies.select("id_twitter").collect()
    ]
    return preview_features(
        add_post_features(preview_candidacies, tables.of_accounts(accounts))
    )
