"""Column profiles of the feature table: data types, category counts and missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.frames import unpivot_columns
from hustings.plans.features.candidacies import CANDIDACY_SCHEMA, candidacy_view
from hustings.plans.modelling.frame import TEST_YEAR, split_by_year

CATEGORY_COLUMNS = (
    "sexe",
    "compte_verifie",
    "sortant",
    "dissident",
    "resultat_election",
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and its non-null and null counts."""
    dtypes = dict(df.dtypes)
    counts = df.agg(
        F.count("*").alias("n_rows"),
        F.expr(f"array({', '.join(f'count(`{name}`)' for name in dtypes)}) AS filled"),
    )
    stack_args = ", ".join(
        f"'{name}', '{dtype}', n_rows, filled[{index}], n_rows - filled[{index}]"
        for index, (name, dtype) in enumerate(dtypes.items())
    )
    return counts.selectExpr(
        f"stack({len(dtypes)}, {stack_args}) AS (column_name, data_type, n_rows, n_filled, n_missing)"
    )


def count_categories(
    df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Count rows per value of each of ``columns``, reporting nulls as ``NaN``."""
    unpivoted = unpivot_columns(df, columns, "coalesce(string({}), 'NaN')")
    grouped = unpivoted.groupBy("column_name", F.col("value").alias("category"))
    return grouped.agg(F.count("*").alias("n_rows"))


def find_null_cells(df: DataFrame, test_year: int = TEST_YEAR) -> DataFrame:
    """Return the null cells in the candidacy columns; aggregate columns are never null."""
    with_split = df.withColumn("split", split_by_year(test_year))
    null_flags = unpivot_columns(
        with_split, list(CANDIDACY_SCHEMA), "{} IS NULL", "candidacy_id", "split"
    )
    return null_flags.filter("value").select("candidacy_id", "column_name", "split")


def category_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count candidacies by sex, account verification, incumbency, dissident status and result."""
    return count_categories(candidacy_view(spark, input_dir))


def missing_value_matrix(
    spark: SparkSession, input_dir: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Return every null cell of the feature table, labelled with its train/test split."""
    return find_null_cells(candidacy_view(spark, input_dir), test_year)
