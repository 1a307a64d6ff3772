"""Test SimHash fingerprints, vantage-point search and duplicate groups against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from hustings.llm.components import connected_components
from hustings.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash_components,
)
from hustings.llm.vantage import find_close_pairs, build_shards
from hustings.operators.frames import create_local_df
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.support import collect_sorted_rows, get_sample_dir


def _reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def _reference_groups(fingerprints: set[int]) -> dict[int, frozenset]:
    groups = {value: frozenset([value]) for value in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (a ^ b).bit_count() <= 3:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return groups


def _reference_result(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, _reference_fingerprint(text)) for doc_id, text, *_ in rows]
    groups = _reference_groups({value for _, value in fingerprints})
    canonical_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        canonical_ids.setdefault(groups[value], doc_id)
    return sort_rows(
        (doc_id, value, canonical_ids.get(groups[value]))
        for doc_id, value in fingerprints
    )


def _to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.fixture(scope="module")
def clustered() -> list[int]:
    """Return random fingerprints with near neighbors, plus a dense cluster varying in ten bits."""
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(300)]
    for value in values * 2:
        values.append(
            value ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6)))
        )
    varying_bits = rng.sample(range(64), 10)
    values += [sum(rng.getrandbits(1) << b for b in varying_bits) for _ in range(400)]
    return sorted(set(values))


@pytest.mark.parametrize("radius, shard_rows", [(3, 25), (5, 400), (0, 10_000)])
def test_vantage_point_search_finds_each_close_pair_once(
    spark, clustered, radius, shard_rows
):
    fingerprints_df = create_local_df(
        spark, [(_to_signed_int64(v),) for v in clustered * 2], "fingerprint long"
    )
    expected = [
        (*sorted([_to_signed_int64(a), _to_signed_int64(b)]), distance)
        for a, b in combinations(clustered, 2)
        if (distance := (a ^ b).bit_count()) <= radius
    ]
    assert collect_sorted_rows(
        find_close_pairs(fingerprints_df, radius, shard_rows)
    ) == sorted(expected)


def test_shard_size_and_replication_are_bounded(spark):
    fingerprints_df = spark.range(20_000).selectExpr("xxhash64(id) AS fingerprint")
    sizes = [
        size
        for _, size in build_shards(fingerprints_df, 3, 2_000)
        .groupBy("node")
        .count()
        .collect()
    ]
    assert max(sizes) <= 2_000
    assert sum(sizes) <= 8 * 20_000


def test_connected_components_of_chain_and_star_graphs(spark, no_broadcast):
    edges = (
        [(n, n + 1) for n in range(40)] + [(100, n) for n in range(100, 200)] + [(7, 6)]
    )
    components_df = connected_components(
        create_local_df(spark, edges, "a long, b long")
    )
    assert sorted(
        size for _, size in components_df.groupBy("component").count().collect()
    ) == [41, 100]


def test_groups_and_drops_near_duplicates(spark):
    original = prose("original", 2_000)
    rows = [
        *((n, original.replace(" ", f" edit{n} ", 1), "web") for n in range(3, 9)),
        (10, "Two  Words", "web"),
        (None, "two words", "web"),
        (10, "two\nwords", "books"),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)
    expected = _reference_result(rows)
    actual = [
        (i, value % 2**64, canonical_id)
        for i, value, canonical_id in find_near_duplicate_groups(docs).collect()
    ]
    assert sort_rows(actual) == expected

    deduplicated_df = drop_near_duplicates(docs)
    expected_ids = [3, 10, 900, 903, None, -904, 905, 906, 907, 907]
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        zip(expected_ids)
    )
    assert_passed_through(deduplicated_df)


def test_components_match_reference_on_sample_data(spark):
    sample_dir = get_sample_dir("sf0.001")
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    expected = [
        (doc_id, f"{value:016x}", canonical_id)
        for doc_id, value, canonical_id in _reference_result(rows)
    ]
    assert collect_sorted_rows(simhash_components(spark, sample_dir)) == sorted(
        expected
    )
