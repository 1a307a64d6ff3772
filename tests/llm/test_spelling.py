"""Test spelling variant grouping against an all-pairs comparison. All words are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hustings.llm.letter_trie import SIDES, Trie, WordBatch, find_near_pairs
from hustings.llm.spelling import Spelling, group_variants, explode_words
from hustings.operators.frames import create_local_df
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import collect_sorted_rows


def _is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted([left, right], key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer))
    )


def reference_words(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def reference_variants(counts: Counter, config: Spelling = Spelling()) -> list[tuple]:
    words = sorted(w for w in counts if len(w) >= config.min_length)
    words = [word for word in words if counts[word] >= config.min_count]
    neighbors = {
        word: [other for other in words if _is_one_edit_apart(word, other)]
        for word in words
    }
    top_neighbor = {
        word: max(neighbors[word], key=counts.get) for word in words if neighbors[word]
    }
    parents = {
        w: parent
        for w, parent in top_neighbor.items()
        if counts[parent] >= config.min_ratio * counts[w]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            counts[w],
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w in words
    ]


def _build_trie(
    words: list[str], n_groups: int
) -> tuple[WordBatch, WordBatch, Trie, list[str]]:
    groups = (np.arange(0x20000) % n_groups).astype(np.uint8)
    queries = WordBatch(pa.array(words), groups)
    paths = pa.concat_arrays([queries.paths(side) for side in SIDES]).to_pylist()
    paths, indexed_words = zip(*sorted(zip(paths, words * 2)))
    return (
        queries,
        WordBatch(pa.array(indexed_words), groups),
        Trie(pa.array(paths), n_groups),
        indexed_words,
    )


@settings(deadline=None)
@given(
    st.sets(st.text("abcé🙂", max_size=5), min_size=1, max_size=80), st.integers(1, 6)
)
def test_trie_finds_each_near_pair_once(words, n_groups):
    words = sorted(words | {"a" * 255, "a" * 256, "a" * 255 + "b", "a" * 512})
    *search_args, indexed_words = _build_trie(words, n_groups)
    actual = [
        sorted([words[query_idx], indexed_words[entry_idx]])
        for indices in find_near_pairs(*search_args)
        for query_idx, entry_idx in zip(*indices)
    ]
    assert sorted(actual) == [
        [a, b] for a in words for b in words if a < b and _is_one_edit_apart(a, b)
    ]


def test_anagrams_do_not_cause_all_pairs_comparison():
    words = list(map("".join, permutations("abcdefgh")))
    queries, _, trie, _ = _build_trie(words, 4)
    leaves = trie.search(queries)
    assert (leaves.stop - leaves.start).sum() == 48 * len(words)


@pytest.mark.parametrize("n_groups, shard_paths", [(10, 100_000), (3, 60), (1, 150)])
def test_variant_groups_match_brute_force(spark, n_groups, shard_paths):
    rng, counts = random.Random(7), Counter()
    for _ in range(700):
        word = "".join(rng.choices("aabcé", k=rng.randint(1, 7)))
        counts[word] = rng.choice([1, 2, 2, 4, 4, 9, 30, 70])
    config = Spelling(min_length=2, min_count=2, min_ratio=2)
    expected = reference_variants(counts, config)
    assert sum(parent not in (None, root) for _, parent, root, *_ in expected) > 10
    occurrences_df = create_local_df(
        spark, zip([*counts.elements(), None]), "word string"
    )
    sharded_config = replace(config, n_groups=n_groups, shard_paths=shard_paths)
    assert (
        collect_sorted_rows(group_variants(occurrences_df, sharded_config)) == expected
    )


def test_handles_variant_chains_ties_casing_and_edge_case_rows(spark, no_broadcast):
    counts = {"Spelling": 625, "SPELING": 125, "speline": 25, "spelin": 5, "spelinx": 4}
    counts |= {
        "colour": 25,
        "colouz": 25,
        "coloud": 5,
        "École": 9,
        "Écoles": 29,
        "écoles": 6,
    }
    rows = [
        (n, f"{word},1" * count, "web")
        for n, (word, count) in enumerate(counts.items())
    ]
    rows += [*make_edge_case_rows(), *[(1, f"{'y' * 3_000} {'y' * 3_001}", None)] * 5]
    actual = collect_sorted_rows(group_variants(explode_words(documents(spark, rows))))
    word_counts = Counter(word for _, text, _ in rows for word in reference_words(text))
    assert actual == reference_variants(word_counts)
    assert {
        ("speline", "speling", "spelling", 25, 2, 125),
        ("coloud", "colour", "colour", 5, 2, 25),
        ("écoles", None, "écoles", 6, 1, None),
    } <= set(actual)


def test_empty_input_returns_no_variants(spark):
    assert group_variants(explode_words(documents(spark, []))).isEmpty()
