"""Tests for histogram-based gradient boosting and the quality classifier."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pytest

from hustings.llm.boosting import BoostedTrees, BoostingConfig, fit_boosted_trees
from hustings.llm.quality_classifier import (
    fit_quality_model,
    load_quality_model,
    quality_scores,
    save_quality_model,
    score_quality,
)
from hustings.llm.text_statistics import STATISTICS, with_statistics
from hustings.operators.frames import create_local_df
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    make_edge_case_rows,
    prose,
)
from tests.support import collect_sorted_rows, get_sample_dir

LABEL_SCHEMA = "doc_id long, quality int"
FAST_BOOSTING = BoostingConfig(n_trees=4, depth=2)


def _reference_boosting(
    features: np.ndarray, targets: np.ndarray, n_trees: int, depth: int
) -> np.ndarray:
    """Return probabilities from exact greedy boosting, with each tree a list of leaf row masks."""
    log_odds = np.full(
        len(features), math.log((targets.sum() + 1) / ((1 - targets).sum() + 1))
    )
    trees = [[np.ones(len(features), bool)] for _ in range(n_trees)]

    def score_leaf(leaf: np.ndarray) -> float:
        return gradient[leaf].sum() ** 2 / (hessian[leaf].sum() + 1) / 2

    def split_leaf(leaf: np.ndarray) -> list[np.ndarray]:
        candidates = [
            [leaf & (c <= v), leaf & (c > v)] for c in features.T for v in np.unique(c)
        ]
        valid_splits = [
            pair
            for pair in candidates
            if min(hessian[child].sum() for child in pair) >= 0.5
        ]
        best_split = max(
            valid_splits, key=lambda pair: sum(map(score_leaf, pair)), default=[leaf]
        )
        return (
            best_split
            if sum(map(score_leaf, best_split)) - score_leaf(leaf) >= 1
            else [leaf]
        )

    for first_active in range(1 - depth, n_trees):
        probabilities = 1 / (1 + np.exp(-log_odds))
        gradient, hessian = probabilities - targets, probabilities * (1 - probabilities)
        for leaves in trees[max(first_active, 0) : first_active + depth]:
            leaves[:] = [child for leaf in leaves for child in split_leaf(leaf)]
        for leaf in trees[first_active] if first_active >= 0 else []:
            log_odds[leaf] -= 0.3 * gradient[leaf].sum() / (hessian[leaf].sum() + 1)
    return 1 / (1 + np.exp(-log_odds))


@pytest.mark.parametrize("depth, n_partitions", [(1, 1), (3, 5)])
def test_histogram_boosting_matches_exact_greedy_reference(spark, depth, n_partitions):
    rng = np.random.default_rng(3)
    features = rng.integers(-10, 20, (500, 3))
    targets = (features[:, 0] * features[:, 1] + rng.normal(0, 40, 500) > 20).astype(
        float
    )
    train_df = create_local_df(
        spark, zip(features.tolist(), targets), "features array<short>, target double"
    )
    model = fit_boosted_trees(
        train_df.coalesce(n_partitions), 3, BoostingConfig(n_trees=5, depth=depth)
    )
    expected = _reference_boosting(features, targets, 5, depth)
    assert model.probabilities(features) == pytest.approx(expected, abs=1e-5)


def test_statistics_match_expected_values(spark):
    rows = [
        (0, "Ça va, 12!\nÇa va, 12!\n# 🙂 x://y.", None),
        (1, None, None),
        (2, "", None),
    ]
    actual = collect_sorted_rows(
        with_statistics(documents(spark, rows)).select("doc_id", "statistics")
    )
    size_stats = {
        "chars": 32,
        "words": 9,
        "lines": 3,
        "word_length": 29 / 9,
        "longest_word": 6,
    }
    char_counts = {
        "lower_case": 8,
        "upper_case": 2,
        "other_letters": 0,
        "digits": 4,
        "punctuation": 3,
    }
    char_counts |= {
        "symbols": 2,
        "spaces": 8,
        "controls": 0,
        "stops": 1,
        "commas": 2,
        "exclamations": 2,
    }
    assert dict(zip(STATISTICS, actual[0][1], strict=True)) == {
        **{
            f"log_{name}": round(1000 * math.log2(1 + n))
            for name, n in size_stats.items()
        },
        **{name: 1000 * n // 32 for name, n in char_counts.items()},
        **{
            "distinct_words": 666,
            "top_word": 222,
            "short_words": 777,
            "repeated_triples": 142,
        },
        **{
            "repeated_lines": 333,
            "short_lines": 1000,
            "finished_lines": 1000,
            "links": 111,
        },
        "compressed_size": 1000 * len(zlib.compress(rows[0][1].encode(), 1)) // 37,
    }
    assert actual[1][1] == actual[2][1] == [0] * len(STATISTICS)


def test_duplicates_do_not_dominate_training_and_edge_case_rows_are_scored(
    spark, no_broadcast
):
    def make_spam_text(n: int) -> str:
        return prose(n, 20 + n).upper().replace(" ", "!! ")

    rows = [
        (n, make_spam_text(n) if n % 2 else prose(n, 20 + n), None) for n in range(100)
    ]
    rows += [(n, make_spam_text(99), None) for n in range(100, 600)]
    labels = [(n, int(n % 2 == 0 or n >= 100)) for n in range(20, 600)]
    labels += [(907, 0), (907, 1), (906, None), (None, 0), (5_000, 0)]
    features_df = with_statistics(documents(spark, rows + make_edge_case_rows()))
    model = fit_quality_model(
        features_df, create_local_df(spark, labels, LABEL_SCHEMA), FAST_BOOSTING
    )
    scored_df = score_quality(features_df, model)
    actual = collect_sorted_rows(scored_df.select("doc_id", "predicted", "score"))
    assert [row[:2] for row in actual[1:21]] == [(n, 1 - n % 2) for n in range(20)]
    assert len(actual) == len(rows + make_edge_case_rows()) and all(
        0 < score < 1 for *_, score in actual
    )
    assert len({score for doc_id, _, score in actual if doc_id in (900, 901)}) == 1
    assert_passed_through(scored_df, "Score")


def test_scores_default_to_one_half_without_labels(spark):
    features_df = with_statistics(documents(spark, make_edge_case_rows()))
    model = fit_quality_model(
        features_df, create_local_df(spark, [], LABEL_SCHEMA), FAST_BOOSTING
    )
    assert collect_sorted_rows(
        score_quality(features_df, model).select("score").distinct()
    ) == [(0.5,)]
    assert score_quality(with_statistics(documents(spark, [])), model).isEmpty()


def test_model_round_trip_preserves_scores_and_rejects_unknown_statistics(
    spark, tmp_path, monkeypatch
):
    rng, shape = np.random.default_rng(5), (12, 8)
    thresholds = rng.choice([3, 40, 500, np.inf], shape)
    feature_indices = rng.integers(len(STATISTICS), size=shape)
    model = BoostedTrees(0.4, feature_indices, thresholds, rng.normal(0, 0.3, shape))
    save_quality_model(spark, model, model_dir := str(tmp_path / "model"))
    features_df = with_statistics(documents(spark, make_edge_case_rows()))
    before, after = (
        collect_sorted_rows(
            score_quality(features_df, scoring_model).select("doc_id", "score")
        )
        for scoring_model in (model, load_quality_model(spark, model_dir))
    )
    assert before == after and len({score for _, score in after}) > 2
    monkeypatch.setattr("hustings.llm.quality_classifier.STATISTICS", STATISTICS[:3])
    with pytest.raises(ValueError, match="unknown statistics"):
        load_quality_model(spark, model_dir)


def test_held_out_accuracy_on_sample_data(spark):
    sample_dir = get_sample_dir("sf0.1")
    scored_df = quality_scores(spark, sample_dir).filter("held_out")
    labeled_df = scored_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    low_quality_f1_expr = (
        "2 * count_if(quality + predicted = 0) / sum(2 - quality - predicted)"
    )
    [(f1, accuracy)] = collect_sorted_rows(
        labeled_df.selectExpr(low_quality_f1_expr, "avg(int(quality = predicted))")
    )
    assert f1 > 0.95 and accuracy > 0.98
