"""Tests for source mixing: per-source targets, exact word budgets and upsampling."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hustings.llm.mixing import cyclic_weights, mix_sources, plan_mix
from hustings.operators.frames import create_local_df
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    split_words,
)

# Ten words per document: 1,000 input words, upsampled to a total budget of 1,500.
SOURCES = ["B"] * 5 + ["a"] * 50 + ["é"] * 21 + [None] * 24
ROWS = [(n, prose(n, 10), source) for n, source in enumerate(SOURCES)]


def _make_weights_df(spark, **weights):
    return create_local_df(spark, weights.items(), "source string, weight double")


def test_redistributes_excess_budget_from_capped_sources(spark):
    docs = documents(spark, ROWS)
    weights = cyclic_weights(docs)
    assert dict(weights.collect()) == {"B": 3, "a": 1, "é": 2, None: 3}
    plan = plan_mix(docs, weights).collect()
    targets = {SOURCES[row.doc_id]: (row.source_size, row.target) for row in plan}
    assert targets == {
        "B": (50, 100),
        "a": (500, 500),
        "é": (210, 420),
        None: (240, 480),
    }


def test_meets_word_budgets_exactly_regardless_of_partitioning(spark, no_broadcast):
    docs = documents(spark, ROWS)
    weights = _make_weights_df(spark, a=123, é=377, B=None)
    plan = plan_mix(docs, weights, total_share=0.5).collect()
    allocation_counts = Counter(
        (SOURCES[row.doc_id], row.taken) for row in plan if row.taken
    )
    assert allocation_counts == {
        ("a", 10): 12,
        ("a", 3): 1,
        ("é", 20): 16,
        ("é", 17): 1,
        ("é", 10): 4,
    }
    assert sort_rows(plan_mix(docs, weights, 0.5, seed=1).collect()) != sort_rows(plan)

    mixed_df = mix_sources(docs.repartition(5), weights, total_share=0.5)
    word_counts = Counter()
    for doc_id, text in mixed_df.select("doc_id", "text").collect():
        assert ROWS[doc_id][1].startswith(text)
        word_counts[doc_id] += len(split_words(text))
    assert word_counts == {row.doc_id: row.taken for row in plan if row.taken}
    assert_passed_through(mixed_df)


def test_heavily_duplicated_row_gets_same_plan_for_every_duplicate(spark):
    rows = [(n, prose(n, 10), "a") for n in [*range(1, 201), *[0] * 100]]
    plan = plan_mix(documents(spark, rows), _make_weights_df(spark, a=1), total_share=2)
    assert sort_rows(plan.collect()) == sort_rows(
        (doc_id, 10, 3_000, 6_000.0, 20) for doc_id, *_ in rows
    )


def test_allocates_budget_to_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (1, None, "silent")]
    docs = documents(spark, rows)
    plan = plan_mix(docs, cyclic_weights(docs)).collect()
    sizes = [(doc_id, len(split_words(text))) for doc_id, text, _ in rows]
    assert sort_rows((row.doc_id, row.size) for row in plan) == sort_rows(sizes)
    assert all(0 <= row.taken <= 2 * row.size for row in plan)
    total_budget = 1.5 * sum(size for _, size in sizes)
    assert sum(row.taken for row in plan) == pytest.approx(total_budget, abs=1)


def test_samples_each_source_in_hash_order_until_budget_is_exhausted(spark):
    rows = [(n, prose(n, 1 + n * 7 % 40), "abc"[n % 3]) for n in range(200)]
    docs = documents(spark, rows)
    plan = {
        row.doc_id: row
        for row in plan_mix(docs, _make_weights_df(spark, a=5, b=1, c=3)).collect()
    }
    shuffled = docs.sort(F.xxhash64(F.lit(0), "doc_id", F.xxhash64("text"))).collect()
    expected = Counter()
    for source in "abc":
        source_docs = [doc for doc in shuffled if doc.source == source]
        budget = int(plan[source_docs[0].doc_id].target + 0.5)
        for doc in source_docs * 2:
            expected[doc.doc_id] += (n_words := min(budget, len(split_words(doc.text))))
            budget -= n_words
    assert {doc_id: row.taken for doc_id, row in plan.items()} == dict(expected)
