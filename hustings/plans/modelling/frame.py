"""Prepare the feature table for model training and evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.dates import age_on, days_elapsed
from hustings.operators.ordering import with_row_number
from hustings.plans.features.candidacies import candidacy_view
from hustings.plans.features.table import AGGREGATE_COLUMNS, load_feature_table

TEST_YEAR = 2022
# Compute ages as of a fixed date so that a model does not depend on when it was trained.
AGE_REFERENCE_DATE = date(2023, 2, 28)
SPLITS = ("train", "test")
N_FOLDS = 5
PERSONAL_INPUTS = (
    "age",
    "compte_twitter",
    "xp_twitter",
    "sexe",
    "nom_derniere_election",
    "sortant",
    "dissident",
    "parti_vainqueur_presidentielles",
)
MODEL_INPUTS = (*PERSONAL_INPUTS, *AGGREGATE_COLUMNS)


def split_by_year(test_year: int) -> Column:
    return F.when(F.col("annee_election") == test_year, "test").otherwise("train")


def add_split_and_label(
    candidacies_df: DataFrame, test_year: int = TEST_YEAR
) -> DataFrame:
    """Add ``split`` and ``label`` (1 for a win, 0 for a loss, null for an unknown result)."""
    return candidacies_df.withColumns(
        {
            "split": split_by_year(test_year),
            "label": F.col("resultat_election").cast("int"),
        }
    )


def filter_training_rows(df: DataFrame) -> DataFrame:
    return df.filter("split = 'train' AND label IS NOT NULL")


def prepare_model_frame(
    features_df: DataFrame,
    *extra_columns: str,
    test_year: int = TEST_YEAR,
    age_day: date = AGE_REFERENCE_DATE,
) -> DataFrame:
    """Return the split, label, model inputs and ``extra_columns``, dropping personal identifiers.

    Note that ``compte_twitter`` is true for candidates with *no* account. ``xp_twitter`` is the
    account's age in days on the date of the first round.
    """
    derived_columns = {
        "age": age_on(age_day, "date_naissance"),
        "compte_twitter": F.col("id_twitter").isNull(),
        "xp_twitter": days_elapsed("date_creation_compte", "date_premier_tour"),
    }
    df = add_split_and_label(features_df, test_year).withColumns(derived_columns)
    return df.selectExpr(
        "candidacy_id", "split", "label", *MODEL_INPUTS, *extra_columns
    )


def assign_stratified_folds(train_df: DataFrame) -> DataFrame:
    """Add ``fold``, assigned round-robin after ordering each label's rows by a hash of their id."""
    sort_columns = ["label", F.xxhash64("candidacy_id"), "candidacy_id"]
    numbered_df = with_row_number(train_df, sort_columns, "position")
    return numbered_df.withColumn(
        "fold", (F.col("position") % N_FOLDS).cast("int")
    ).drop("position")


def model_frame(
    spark: SparkSession,
    input_dir: str,
    test_year: int = TEST_YEAR,
    age_day: date = AGE_REFERENCE_DATE,
) -> DataFrame:
    """Return one row of model inputs per candidacy, with ``test_year`` held out as the test split."""
    return prepare_model_frame(
        load_feature_table(spark, input_dir), test_year=test_year, age_day=age_day
    )


def stratified_folds(
    spark: SparkSession, input_dir: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Split the training rows into five deterministic folds, stratified by label."""
    train_df = filter_training_rows(
        add_split_and_label(candidacy_view(spark, input_dir), test_year)
    )
    return assign_stratified_folds(train_df.select("candidacy_id", "label"))


def class_balance(
    spark: SparkSession, input_dir: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Return the class counts and balanced class weights for each split."""
    df = add_split_and_label(candidacy_view(spark, input_dir), test_year)
    class_conditions = ("label = 0", "label = 1", "label IS NULL")
    stack_args = ", ".join(
        ", ".join(
            [
                f"'{split}'",
                *(
                    f"count_if(split = '{split}' AND {condition})"
                    for condition in class_conditions
                ),
            ]
        )
        for split in SPLITS
    )
    counts_df = df.selectExpr(
        f"stack(2, {stack_args}) AS (split, n_lost, n_won, n_unlabelled)"
    )
    return counts_df.withColumn("total", F.col("n_lost") + F.col("n_won")).selectExpr(
        "*",
        "try_divide(total, 2 * n_lost) AS weight_lost",
        "try_divide(total, 2 * n_won) AS weight_won",
    )
