"""Model evaluation: metrics, feature importances, explanations and post feature ablation."""

from __future__ import annotations

from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.frames import run_concurrently, create_local_df, union_all
from hustings.plans.features.table import load_feature_table
from hustings.plans.modelling.frame import (
    MODEL_INPUTS,
    PERSONAL_INPUTS,
    SPLITS,
    TEST_YEAR,
    model_frame,
    prepare_model_frame,
    filter_training_rows,
)
from hustings.plans.modelling.metrics import classification_metrics
from hustings.plans.modelling.models import Learner, Model
from hustings.plans.modelling.settings import DEFAULT_FOREST, DEFAULT_TREE
from hustings.sources.workspace import checkpoint_rows

MODELS = {"tree": DEFAULT_TREE, "forest": DEFAULT_FOREST}
FEATURE_SETS = {"all": MODEL_INPUTS, "no_posts": PERSONAL_INPUTS}


def _fit_tree_and_forest(df: DataFrame) -> dict[str, Model]:
    learner = Learner(filter_training_rows(df))
    return dict(
        zip(
            MODELS,
            run_concurrently(
                partial(learner.fit, params) for params in MODELS.values()
            ),
        )
    )


def model_metrics(
    spark: SparkSession, input_dir: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Return train and test classification metrics for a decision tree and a random forest."""
    labelled_df = checkpoint_rows(
        model_frame(spark, input_dir, test_year).dropna(subset="label")
    )
    predictions_df = union_all(
        model.predict(labelled_df).select(
            F.lit(name).alias("model"), "split", "label", "prediction"
        )
        for name, model in _fit_tree_and_forest(labelled_df).items()
    )
    groups_df = create_local_df(
        spark, product(MODELS, SPLITS), "model string, split string"
    )
    return classification_metrics(predictions_df, groups_df)


def feature_importances(
    spark: SparkSession, input_dir: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Return the feature importances of a decision tree and a random forest."""
    train_df = checkpoint_rows(
        filter_training_rows(model_frame(spark, input_dir, test_year))
    )
    return union_all(
        model.importances().select(F.lit(name).alias("model"), "*")
        for name, model in _fit_tree_and_forest(train_df).items()
    )


def tree_top_nodes(
    spark: SparkSession, input_dir: str, test_year: int = TEST_YEAR, depth: int = 3
) -> DataFrame:
    """Return the top levels of a decision tree as readable rules with training row counts.

    Node ``k`` sends values up to its threshold to node ``2k`` and greater ones to ``2k + 1``.
    """
    train_df = checkpoint_rows(
        filter_training_rows(model_frame(spark, input_dir, test_year))
    )
    return Learner(train_df).fit(DEFAULT_TREE).top_nodes(depth)


def explain_predictions(
    spark: SparkSession, input_dir: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Return per-feature contributions to the random forest's prediction for each test candidacy.

    At each node on the decision path, the change in win rate is attributed to the split feature,
    so ``base_rate`` plus all contributions equals ``probability``.
    """
    df = checkpoint_rows(model_frame(spark, input_dir, test_year))
    return (
        Learner(filter_training_rows(df))
        .fit(DEFAULT_FOREST)
        .explain(df.filter("split = 'test'"))
    )


def backtest_post_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest each election by training on earlier ones, with and without post features.

    If ``all`` does no better than ``no_posts``, posts add no signal beyond personal and party data.
    """
    df = prepare_model_frame(load_feature_table(spark, input_dir), "annee_election")
    df = checkpoint_rows(df.dropna(subset="label"))
    counts_by_year = dict(df.groupBy("annee_election").count().collect())
    trials = [
        (
            year,
            feature_set,
            sum(
                count
                for train_year, count in counts_by_year.items()
                if train_year < year
            ),
        )
        for year, feature_set in product(sorted(counts_by_year)[1:], FEATURE_SETS)
    ]
    groups_df = create_local_df(
        spark, trials, "test_year bigint, feature_set string, n_train bigint"
    )

    def run_trial(year: int, feature_set: str, n_train: int) -> DataFrame:
        learner = Learner(
            df.filter(F.col("annee_election") < year), FEATURE_SETS[feature_set]
        )
        scored_df = learner.fit(DEFAULT_FOREST).predict(
            df.filter(F.col("annee_election") == year)
        )
        trial_columns = dict(
            zip(groups_df.columns, map(F.lit, (year, feature_set, n_train)))
        )
        return checkpoint_rows(scored_df.select("label", "prediction")).withColumns(
            trial_columns
        )

    # With fewer than two elections there are no trials, so this empty DataFrame supplies the schema.
    empty_df = groups_df.selectExpr("*", "0 AS label", "0 AS prediction").limit(0)
    prediction_dfs = run_concurrently(partial(run_trial, *trial) for trial in trials)
    return classification_metrics(union_all([empty_df, *prediction_dfs]), groups_df)
