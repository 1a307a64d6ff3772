"""Test residue dot products against Python integers and hard negative mining against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hustings.llm.hard_negatives import MiningConfig, mine_hard_negatives
from hustings.llm.residues import MAX_PRODUCT, PRIMES, ResidueSystem
from hustings.llm.score_windows import WindowedTopK
from hustings.operators.frames import create_local_df
from tests.llm.corpus import add_conflicting_columns
from tests.support import collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize(
    "width, largest", [(1, 11), (64, 150), (3_000, 125), (5, 900_000_000)]
)
def test_dot_products_are_exact(width, largest):
    rng = np.random.default_rng(width)
    matrix = rng.integers(-largest, largest, (12, width), endpoint=True)
    matrix[:2] = [[largest], [-largest]]
    system = ResidueSystem(width * largest**2)
    expected = matrix.astype(object) @ matrix.astype(object).T
    assert system.products(matrix, system.encode(matrix)).tolist() == expected.tolist()


def test_uses_fewest_primes_for_bound():
    bounds = [0, 125, 126, 65_536, MAX_PRODUCT]
    assert [len(ResidueSystem(bound).primes) for bound in bounds] == [
        1,
        1,
        2,
        3,
        len(PRIMES),
    ]


_SCORES = st.integers(-6, 6)
_SCORE_WINDOWS = st.lists(
    st.fixed_dictionaries({"low": _SCORES, "high": _SCORES}), max_size=4
)
_SCORE_LISTS = st.lists(_SCORES, min_size=24, max_size=24)


@settings(deadline=None)
@given(
    st.lists(st.tuples(_SCORE_WINDOWS, _SCORE_LISTS), min_size=1),
    st.integers(1, 4),
    st.integers(1, 24),
)
def test_windowed_top_k_matches_full_sort(anchors, k, batch_size):
    windows, score_matrix = zip(*anchors)
    windows_type = pa.list_(pa.struct({"low": pa.int64(), "high": pa.int64()}))
    top_k = WindowedTopK(
        pa.array([[{"low": 0, "high": 0}], *windows], windows_type)[1:], k
    )
    for start in range(0, 24, batch_size):
        anchor, column, score = top_k.in_reach(
            np.array(score_matrix)[:, start : start + batch_size]
        )
        top_k.offer(anchor, start + column, score)
    expected = []
    for anchor, (anchor_windows, scores) in enumerate(anchors):
        for window_index, window in enumerate(anchor_windows):
            candidates = [
                row
                for row in range(24)
                if window["low"] <= scores[row] <= window["high"]
            ]
            candidates.sort(key=lambda row: -scores[row])
            expected += [
                (anchor, window_index, row, scores[row]) for row in candidates[:k]
            ]
    assert list(zip(*top_k.found())) == expected


def _reference_triples(rows: list[tuple]) -> list[tuple]:
    valid_rows = {}
    for vec_id, embedding, label in rows:
        if None not in (vec_id, embedding, label) and None not in embedding:
            if all(map(math.isfinite, embedding)):
                row = (label, [math.floor(256 * x) for x in embedding])
                valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    triples = []
    for anchor, (anchor_label, anchor_vector) in valid_rows.items():
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(anchor_vector, vector)),
                candidate,
                label == anchor_label,
            )
            for candidate, (label, vector) in valid_rows.items()
            if candidate != anchor and anchor % 5 == 0
        )
        for positive_score, positive in [
            (-score, candidate) for score, candidate, same_label in ranked if same_label
        ][:5]:
            hard_negatives = [
                r
                for r in ranked
                if not r[2]
                and 50 * positive_score <= -100 * r[0] <= 95 * positive_score
            ]
            for rank, (score, negative, _) in enumerate(hard_negatives[:3], 1):
                triples.append(
                    (anchor, positive, rank, negative, positive_score, -score)
                )
    return sorted(triples)


@pytest.mark.parametrize("block_values, length", [(1 << 20, 1), (150, 1), (600, 1e6)])
def test_triples_match_brute_force(spark, block_values, length):
    rng = random.Random(9)
    rows = [
        (n, [length * rng.gauss(0.1, 0.4) for _ in range(4)], rng.choice([0, 0, 1, 2]))
        for n in range(-20, 160)
    ]
    # A third of the rows share the same vector to produce many tied scores.
    rows += [(n, rows[0][1], n % 3) for n in range(200, 290)]
    rows += [
        *[rows[5]] * 3,
        (rows[10][0], [0.5] * 4, 0),
        (300, [0.9, 0.1], 1),
        (305, [], 1),
        (310, [0.3] * 4, 7),
        (None, [0.5] * 4, 1),
        (315, None, 1),
        (320, [0.5] * 4, None),
        *(
            (325 + 5 * n, [0.5, invalid], 1)
            for n, invalid in enumerate([None, math.nan, -math.inf])
        ),
    ]
    vectors_df = add_conflicting_columns(
        create_local_df(spark, rows, SCHEMA)
    ).withColumn("vector", F.lit("theirs"))
    config = MiningConfig(block_values=block_values)
    triples_df = mine_hard_negatives(vectors_df, F.expr("vec_id % 5 = 0"), config)
    expected = _reference_triples(rows)
    assert len(expected) > 500 and collect_sorted_rows(triples_df) == expected


def test_block_scored_in_multiple_batches_matches_brute_force(spark):
    rng = random.Random(4)
    rows = [
        (n, [rng.randint(-3, 4) / 8 for _ in range(3)], min(rng.randrange(6), 3))
        for n in range(2_600)
    ]
    triples_df = mine_hard_negatives(
        create_local_df(spark, rows, SCHEMA), F.expr("vec_id % 5 = 0")
    )
    assert collect_sorted_rows(triples_df) == _reference_triples(rows)


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0)], [(0, [1.0], 0), (1, [1.0], 0)]])
def test_no_triples_when_anchor_positive_or_negative_is_missing(spark, rows):
    assert mine_hard_negatives(
        create_local_df(spark, rows, SCHEMA), F.expr("vec_id = 0")
    ).isEmpty()


def test_raises_on_score_overflow(spark):
    with pytest.raises(OverflowError):
        mine_hard_negatives(
            create_local_df(spark, [(0, [1e30], 0)], SCHEMA), F.lit(True)
        )
