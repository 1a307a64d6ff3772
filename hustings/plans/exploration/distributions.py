"""Distributions of activity and popularity metrics across candidacies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.frames import unpivot_columns
from hustings.operators.ordering import with_exclusive_prefix_sum
from hustings.plans.features.table import load_feature_table
from hustings.plans.features.windows import CONCERN_WINDOWS, TIME_WINDOWS

# A candidacy above these thresholds is considered active or popular.
METRIC_THRESHOLDS = {
    "nb_tweets": 100,
    "sum_likes": 400,
    "max_likes": 15,
    "sum_retweets": 40,
}
COLUMN_THRESHOLDS = {
    f"{metric}_{window.name}": threshold
    for metric, threshold in METRIC_THRESHOLDS.items()
    for window in TIME_WINDOWS
} | {
    f"nb_tweets_{window.name}": METRIC_THRESHOLDS["nb_tweets"]
    for window in CONCERN_WINDOWS
}


def count_above_thresholds(
    df: DataFrame, thresholds: Mapping[str, int] = COLUMN_THRESHOLDS
) -> DataFrame:
    """Count the rows that exceed each column's threshold."""
    counts = df.selectExpr(
        *(
            f"count_if({name} > {threshold}) AS {name}"
            for name, threshold in thresholds.items()
        )
    )
    stack_args = ", ".join(
        f"'{name}', {threshold}, {name}" for name, threshold in thresholds.items()
    )
    return counts.selectExpr(
        f"stack({len(thresholds)}, {stack_args}) AS (column_name, threshold, n_above)"
    )


def compute_survival_curves(
    df: DataFrame, columns: Sequence[str] = tuple(COLUMN_THRESHOLDS)
) -> DataFrame:
    """For each column and non-zero value ``x``, count the rows equal to and greater than ``x``."""
    nonzero_values = unpivot_columns(df, columns, "bigint({})").filter("value != 0")
    value_counts = (
        nonzero_values.groupBy("column_name", "value")
        .count()
        .toDF("column_name", "x", "n_equal")
    )
    return with_exclusive_prefix_sum(
        value_counts, ["column_name"], F.desc("x"), "n_equal", "n_above"
    )


def threshold_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the candidacies above the activity thresholds for posts, likes and reposts."""
    return count_above_thresholds(load_feature_table(spark, input_dir))


def survival_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return survival curves: how many candidacies exceed each value of posts, likes and reposts.

    Zeros are excluded: most candidacies have them, and they would flatten the rest of a chart.
    """
    return compute_survival_curves(load_feature_table(spark, input_dir))
