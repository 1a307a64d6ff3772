"""Tests for obfuscated term matching and lexicon fitting. The insults are synthetic test data."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hustings.llm.lexicon import PADDING_WORDS, Lexicon
from hustings.llm.toxicity import fit_lexicon, score_toxicity, toxicity_scores
from hustings.operators.frames import create_local_df
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    make_edge_case_rows,
    prose,
)
from tests.support import collect_sorted_rows, get_sample_dir

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "text",
    [
        *("IDIOT!!", "1d10t", "id!ot", "a$$hole", "m0r0n$$$"),
        *("\u0456d\u0456\u043et", "id\u200biot", "ｉｄｉｏｔ"),
    ],
)
def test_detects_obfuscated_terms(text):
    assert Lexicon().density(f"you—{text}".encode()) == 1 / (2 + PADDING_WORDS)


@pytest.mark.parametrize(
    "text", ["an oxymoron", "Trash\ncans", "idiot-proof", "room 5417", ""]
)
def test_ignores_benign_usage(text):
    assert Lexicon(Lexicon().terms | {"salt": 1.0}).density(text.encode()) == 0


@given(st.lists(st.sampled_from(["a", "b", "ab", "abc", "c"])))
def test_automaton_matches_naive_word_scan(words):
    lexicon = Lexicon({"a": 1.0, "ab*": 2.0, "abc": 4.0, "a b": 8.0}, ["c a"])
    total_weight = 0
    for prev_word, word, next_word in zip([None, *words], words, [*words[1:], None]):
        if (prev_word, word) != ("c", "a"):
            total_weight += (
                8
                if (word, next_word) == ("a", "b")
                else {"a": 1, "ab": 2, "abc": 4}.get(word, 0)
            )
    assert lexicon.density(" ".join(words).encode()) == total_weight / (
        len(words) + PADDING_WORDS
    )


def test_scores_decrease_with_length_and_are_zero_for_edge_case_rows(spark):
    rows = [(n, f"{prose(n, n)} you stupid moron", "web") for n in (10, 100, 1_000)]
    scored_df = score_toxicity(documents(spark, rows + make_edge_case_rows()))
    matched_df = (
        scored_df.filter("score > 0")
        .orderBy(F.desc("score"))
        .select("doc_id", "predicted")
    )
    assert list(map(tuple, matched_df.collect())) == [(10, 1), (100, 1), (1_000, 0)]
    assert scored_df.filter("score = 0").count() == len(make_edge_case_rows())
    assert_passed_through(scored_df, "Score")


def test_learns_stem_without_overfitting_to_duplicated_text(spark):
    def make_toxic_text(n: int) -> str:
        return f"{prose(n, 60)} qwyx{prose(-n, 1)} qwyx{prose(n / 2, 1)}"

    rows = [
        (n, make_toxic_text(n) if n < 20 else prose(n, 60), None) for n in range(100)
    ]
    rows += [(n, make_toxic_text(0), None) for n in range(100, 150)]
    labels = [(n, int(not 20 <= n < 100)) for n in range(150)] + [
        (900, 1),
        (901, None),
        (None, 1),
    ]
    lexicon = fit_lexicon(
        documents(spark, rows + make_edge_case_rows()),
        create_local_df(spark, labels, LABEL_SCHEMA),
    )
    assert lexicon.density(make_toxic_text(777).encode()) > lexicon.threshold
    assert lexicon.density(prose(0, 60).encode()) == 0


@given(st.data())
def test_mixed_obfuscations_normalize_to_plain_text(data):
    substitutions = {
        "a": "aA4@\u0430\u03b1",
        "e": "eE3\u0435ｅ",
        "o": "oO0\u043e\u03bf",
        "s": "sS5$\u0455",
    }
    plain = "pathetic worthless moron"
    obfuscated = "".join(
        data.draw(st.sampled_from(substitutions.get(c, c))) for c in plain
    )
    assert (
        Lexicon().density(obfuscated.encode()) == Lexicon().density(plain.encode()) > 0
    )


def test_fitted_terms_and_threshold_match_reference(spark):
    rng = random.Random(5)
    texts = [
        f"{prose(n, 40)} {' '.join(rng.choices(['qwyx', 'wrrx'], k=rng.randint(0, max_terms)))}"
        for n, max_terms in enumerate([6] * 40 + [1] * 20 + [0] * 100)
    ]
    # The first document has conflicting labels, so it is treated as toxic.
    labels = create_local_df(
        spark, [(0, 0), *((n, int(n < 40)) for n in range(160))], LABEL_SCHEMA
    )
    docs = documents(spark, [(n, text, None) for n, text in enumerate(texts)])
    lexicon = fit_lexicon(docs, labels, Lexicon({}))

    def count_terms(text: str) -> Counter:
        words = text.split()
        return Counter(
            [*words, *(f"{w[:k]}*" for w in words for k in range(3, len(w) + 1))]
        )

    toxic = list(map(count_terms, texts[:40]))
    clean = list(map(count_terms, texts[40:]))
    word_totals = [len(" ".join(subset).split()) for subset in (texts[:40], texts[40:])]
    expected = {}
    for term in set().union(*toxic):
        observed = [
            sum(min(counts[term], 4) for counts in subset) for subset in (toxic, clean)
        ]
        lift = observed[0] / word_totals[0] / ((observed[1] + 0.5) / word_totals[1])
        rate = sum(observed) / sum(word_totals)
        g_statistic = sum(
            2 * n * math.log(n / (rate * total))
            for n, total in zip(observed, word_totals)
            if n
        )
        if (
            sum(term in counts for counts in toxic) >= 2
            and lift > 5
            and g_statistic >= 20
        ):
            expected[term] = 1 - 5 / lift
    assert "qwyx" in expected and lexicon.terms == pytest.approx(expected)

    densities = [lexicon.density(text.encode()) for text in texts]

    def count_errors(threshold: float) -> int:
        return sum(
            (density >= threshold) != (n < 40) for n, density in enumerate(densities)
        )

    assert count_errors(lexicon.threshold) == min(map(count_errors, densities))


def test_single_class_labels_return_default_lexicon(spark):
    labels = create_local_df(spark, [(907, 0), (906, None)], LABEL_SCHEMA)
    assert fit_lexicon(documents(spark, make_edge_case_rows()), labels) == Lexicon()


def test_held_out_f1_on_sample_data(spark):
    sample_dir = get_sample_dir("sf0.1")
    scored_df = toxicity_scores(spark, sample_dir).filter("held_out")
    labeled_df = scored_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    [(f1,)] = collect_sorted_rows(
        labeled_df.selectExpr("2 * sum(toxic * predicted) / sum(toxic + predicted)")
    )
    assert f1 > 0.9
