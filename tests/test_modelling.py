"""Tests for the modelling jobs: holdout accuracy, absence of data leakage, and determinism."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hustings.operators.frames import create_local_df
from hustings.plans.features.table import extract_feature_table
from hustings.plans.modelling import districts, evaluation
from hustings.plans.modelling.encoding import (
    FeatureEncoding,
    encode_features,
    fit_categories,
)
from hustings.plans.modelling.frame import (
    model_frame,
    stratified_folds,
    filter_training_rows,
    assign_stratified_folds,
)
from hustings.statements import load_statement
from tests.support import (
    assert_matches_sql,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
    get_sample_dir,
    settings,
)


@pytest.fixture(scope="module")
def small() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory) -> str:
    """Export the feature table for the largest sample and return the output directory."""
    output_dir = str(tmp_path_factory.mktemp("export"))
    extract_feature_table(spark, get_sample_dir("sf0.1"), output_dir)
    return output_dir


def _always_positive_f1(n_won: int, n_rows: int) -> float:
    return 2 * n_won / (n_won + n_rows)


def test_folds_are_stratified_by_label_and_independent_of_row_order(spark, small):
    folds_df = stratified_folds(spark, small)
    fold_sizes = Counter(row[1:] for row in collect_sorted_rows(folds_df))
    for label in (0, 1):
        assert np.ptp([fold_sizes[label, fold] for fold in range(5)]) <= 1
    assert fold_sizes.total() == filter_training_rows(model_frame(spark, small)).count()
    assert_tables_equal(
        assign_stratified_folds(folds_df.drop("fold").repartition(7)), folds_df
    )


def test_encoding_handles_high_cardinality_categories(spark, no_broadcast):
    df = spark.range(3_000).selectExpr(
        "id AS candidacy_id",
        "IF(id = 7, NULL, 'A') AS nom_derniere_election",
        "lpad(string(id), 4, '0') AS sexe",
        "-id AS age",
    )
    encoding = FeatureEncoding.from_table(FeatureEncoding.fit(df, df.columns[1:]).table)
    assert len(encoding) == 3_001
    encoded_df = encoding.encode(df.where("candidacy_id IN (0, 7, 2999)"))
    assert [
        {index: value for index, value in enumerate(features) if value}
        for _, features in collect_sorted_rows(
            encoded_df.select("candidacy_id", "features")
        )
    ] == [{}, {0: 1, 7: 1, 3_000: -7}, {2_999: 1, 3_000: -2_999}]


def test_default_models_beat_baseline_f1_on_both_splits(spark, export):
    metrics = evaluation.model_metrics(spark, export).collect()
    assert [
        row.f1_score > _always_positive_f1(row.n_won, row.n_rows) for row in metrics
    ] == [True] * 4


def test_feature_importances_are_computed_per_model(spark, small):
    importances_pdf = (
        evaluation.feature_importances(spark, small).toPandas().sort_values("position")
    )
    feature_names = [
        name
        for _, name in collect_sorted_rows(
            fit_categories(spark, small).select("position", "feature_name")
        )
    ]
    tree_pdf, forest_pdf = (
        importances_pdf[importances_pdf.model == model] for model in ("tree", "forest")
    )
    assert list(tree_pdf.feature_name) == list(forest_pdf.feature_name) == feature_names
    assert [tree_pdf.importance.sum(), forest_pdf.importance.sum()] == pytest.approx(
        [1, 1]
    )
    assert importances_pdf.importance.min() == 0 and list(tree_pdf.importance) != list(
        forest_pdf.importance
    )


def test_most_district_winner_predictions_are_correct(spark, small):
    winners_df = districts.predict_district_winners(spark, small)
    assert_matches_sql(
        winners_df.select(winners_df.columns[:2]), "district_sizes", small
    )
    assert winners_df.agg(F.avg("label")).first()[0] > 0.5


def test_expected_seats_sum_to_district_count_and_beat_baseline(spark, small):
    seats_pdf = districts.party_seat_forecast(spark, small).toPandas()
    n_districts = run_sql(load_statement("district_sizes"), small).num_rows
    assert (
        seats_pdf.n_favourites.sum()
        == n_districts
        == pytest.approx(seats_pdf.expected_seats.sum())
    )
    proportional_baseline = (
        seats_pdf.n_candidacies * n_districts / seats_pdf.n_candidacies.sum()
    )
    assert (seats_pdf.expected_seats - seats_pdf.n_won).abs().sum() < (
        proportional_baseline - seats_pdf.n_won
    ).abs().sum()


def test_ties_break_by_lowest_id_and_zero_probability_seat_is_split_evenly(spark):
    rows = [("d", 9, "B", 0.4, 1), ("d", 3, "A", 0.4, None), ("d", 1, None, 0.2, 0)]
    rows += [("e", 4, "B", 0.0, 0), ("e", 5, "A", 0.0, 1)]
    schema = (
        "code_circonscription string, candidacy_id bigint, nom_derniere_election string"
    )
    scored_df = create_local_df(spark, rows, f"{schema}, probability double, label int")
    assert collect_sorted_rows(districts.get_district_favourites(scored_df)) == [
        ("d", 3, 0.4, None, 3),
        ("e", 4, 0.0, 0, 2),
    ]
    assert collect_sorted_rows(districts.forecast_party_seats(scored_df)) == [
        ("A", 2, 1, 0.9, 1),
        ("B", 2, 1, 0.9, 1),
        (None, 1, 0, 0.2, 0),
    ]


def test_backtest_trains_only_on_earlier_years(spark, small):
    results_df = evaluation.backtest_post_features(spark, small)
    assert_matches_sql(
        results_df.select(results_df.columns[:5]), "backtest_sizes", small
    )
    assert all(
        row.f1_score > 0.4 for row in results_df.where("test_year = 2022").collect()
    )
