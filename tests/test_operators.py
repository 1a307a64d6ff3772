"""Tests for the generic operators, checked against simple reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import pytest
from pyspark.sql import functions as F

from hustings.operators import pagerank, paths
from hustings.operators.cooccurrence import find_frequent_pairs
from hustings.operators.copies import deduplicate_stream, keep_first, keep_last
from hustings.operators.frames import create_local_df
from hustings.operators.joins import skew_join
from hustings.operators.ordering import with_row_number, with_exclusive_prefix_sum
from tests.support import (
    assert_tables_equal,
    get_physical_plan,
    reference_pagerank,
    collect_sorted_rows,
    settings,
)


def test_deduplication_takes_all_columns_from_one_row_including_nulls(spark):
    rows = [(1, 2, "b", 5), (1, 1, None, 4), (1, 3, "c", None)]
    duplicates_df = create_local_df(spark, rows, "key int, place int, x string, y int")
    assert collect_sorted_rows(
        keep_first(duplicates_df, ["key"], ["place"], ["x", "y"])
    ) == [(1, None, 4)]
    last_df = keep_last(
        duplicates_df, ["key"], ["place"], ["x", "y"], F.count("*").alias("n")
    )
    assert collect_sorted_rows(last_df) == [(1, "c", None, 3)]


def test_deduplicate_stream_drops_in_batch_duplicates_before_state_store(
    spark, tmp_path
):
    input_df = spark.range(0, 30_000, 1, 3).selectExpr("IF(id % 3 = 0, NULL, id) AS id")
    input_df.write.parquet(str(tmp_path / "in"))
    stream_df = deduplicate_stream(
        spark.readStream.schema(input_df.schema).parquet(str(tmp_path / "in"))
    )
    query = stream_df.writeStream.trigger(availableNow=True).start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()
    assert_tables_equal(spark.read.parquet(str(tmp_path / "out")), input_df.distinct())
    [state_operator] = query.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] <= 3


def _make_skewed_df(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END AS key"
    return spark.range(0, 90_000, 1, 16).selectExpr(
        "id", key_expr, "md5(string(id)) AS payload"
    )


def _make_aggregated_df(spark):
    return spark.range(8000).groupBy((F.col("id") % 4000).alias("key")).count()


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, no_broadcast, how, adaptive):
    left_df = _make_skewed_df(spark).filter("id < 6000")
    right_df = _make_aggregated_df(spark).union(
        spark.sql("VALUES (7L, -1L), (NULL, -2L)")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        assert_tables_equal(
            skew_join(left_df, right_df, ["key"], how, ["id"]),
            left_df.join(right_df, "key", how),
        )


def test_skew_join_splits_hot_key_across_partitions(spark, no_broadcast):
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }

    def get_max_partition_rows(joined_df) -> int:
        return max(
            Counter(
                row[0]
                for row in collect_sorted_rows(
                    joined_df.select(F.spark_partition_id(), "*")
                )
            ).values()
        )

    left_df = _make_skewed_df(spark)
    right_df = _make_aggregated_df(spark)
    for adaptive in ("true", "false"):
        with settings(
            spark, small_partition_conf | {"spark.sql.adaptive.enabled": adaptive}
        ):
            assert (
                get_max_partition_rows(left_df.join(right_df, "key", "left")) >= 30_000
            )
            assert (
                get_max_partition_rows(
                    skew_join(left_df, right_df, ["key"], "left", ["id"])
                )
                < 6_000
            )


def test_skew_join_broadcasts_small_table(spark):
    joined_df = skew_join(
        _make_skewed_df(spark), _make_aggregated_df(spark), ["key"], "left", ["id"]
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_row_numbers_are_consecutive_across_range_partitions(spark, size):
    values = random.Random(size).sample(range(-(2**61), 2**61), size)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_number(
            create_local_df(spark, zip(values), "value bigint"), ["value"], "n"
        )
    assert collect_sorted_rows(numbered_df) == [
        (value, n) for n, value in enumerate(sorted(values), 1)
    ]


def test_prefix_sum_carries_across_range_partitions_of_large_group(spark):
    rows = [("hot" if x % 4 else f"g{x % 28}", x, x % 5) for x in range(800)]
    df = create_local_df(spark, rows, "name string, x int, weight int")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        prefix_sums = collect_sorted_rows(
            with_exclusive_prefix_sum(df, ["name"], F.desc("x"), "weight", "above")
        )
    assert prefix_sums == sorted(
        (
            name,
            x,
            weight,
            sum(w for other_name, y, w in rows if other_name == name and y > x),
        )
        for name, x, weight in rows
    )


def _run_frequent_pairs(spark, baskets: list[list[int]], min_count: int) -> list[tuple]:
    baskets_df = create_local_df(spark, zip(baskets), "items array<int>")
    return collect_sorted_rows(find_frequent_pairs(baskets_df, "items", min_count))


@pytest.mark.parametrize("min_count", [2, 3])
def test_frequent_pairs_are_counted_exactly(spark, min_count):
    rng = random.Random(3)
    skewed_items = [int(rng.paretovariate(0.4)) % 400 for _ in range(3000)]
    baskets = [rng.choices(skewed_items, k=rng.randrange(9)) for _ in range(600)]
    baskets += [rng.sample(range(400), size) for size in (64, 65, 90, 150, 200)]
    baskets += [baskets[-3]]
    item_counts = Counter(item for basket in baskets for item in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    assert _run_frequent_pairs(spark, baskets, min_count) == sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_count
    )


def test_frequent_pairs_avoids_pair_explosion_for_huge_basket(spark):
    baskets = [list(range(100_000)), *([n, n + 1] for n in range(0, 100_000, 2))]
    assert _run_frequent_pairs(spark, baskets, 2) == [
        (n, n + 1, 2, 2, 2) for n in range(0, 100_000, 2)
    ]


@pytest.mark.parametrize("n_links", [0, 150])
def test_pagerank_handles_hub_and_dangling_nodes(spark, n_links):
    rng = random.Random(5)
    weights = {
        (rng.choice([0, rng.randrange(25)]), rng.randrange(35)): rng.randint(1, 9)
        for _ in range(n_links)
    }
    edges = [(*endpoints, weight) for endpoints, weight in weights.items()]
    edges_df = create_local_df(
        spark, edges, "source bigint, target bigint, weight bigint"
    )
    with mock.patch.object(pagerank, "LINKS_PER_SLICE", 4):
        scores_df = pagerank.pagerank(
            spark.range(40).toDF("node"), edges_df, iterations=7
        )
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        reference_pagerank(range(40), edges, 7), rel=1e-12
    )


def _reference_bfs(edges: list[tuple]) -> list[tuple]:
    visited, frontier, distance = {}, {None: None}, 0
    while frontier:
        distance, next_frontier = distance + 1, {}
        for via, node, origin in edges:
            if via in frontier and node not in visited:
                path_origin = origin if via is None else frontier[via]
                next_frontier[node] = min(
                    path_origin, next_frontier.get(node, path_origin)
                )
        visited |= {node: (distance, origin) for node, origin in next_frontier.items()}
        frontier = next_frontier
    return sorted((node, *path) for node, path in visited.items())


def _run_nearest_start(spark, edges: list[tuple]) -> list[tuple]:
    return collect_sorted_rows(
        paths.find_shortest_paths(
            create_local_df(spark, edges, "via int, node int, origin int")
        )
    )


@pytest.mark.parametrize("seed", range(3))
def test_shortest_paths_match_bfs_on_random_graphs(spark, seed):
    rng, edges = random.Random(seed), []
    for offset in range(0, 4000, 40):
        nodes = range(offset, offset + 40)
        edges += [(node, node + 1, 0) for node in nodes[:-1] if rng.random() < 0.93]
        edges += [(*rng.choices(nodes, k=2), 0) for _ in range(rng.randrange(20))]
        edges += [
            (None, rng.choice(nodes), rng.randrange(99))
            for _ in range(rng.randrange(4))
        ]
    assert _run_nearest_start(spark, edges) == _reference_bfs(edges)


def test_shortest_paths_converge_in_few_iterations_on_long_chain_with_branches(spark):
    edges = [(None, 0, 1), *((node, node + 1, 0) for node in range(2000))]
    for node in range(0, 1990, 10):
        edges += [(node, -node - 1, 0), (-node - 1, node + 2, 0), (node, node, 0)]
    with mock.patch.object(paths, "_jumped", wraps=paths._jumped) as jump_spy:
        assert _run_nearest_start(spark, edges) == _reference_bfs(edges)
    assert jump_spy.call_count <= 15


def test_shortest_paths_reach_all_nodes_when_pointer_jumping_does_not_apply(spark):
    edges = [
        (None, 0, 1),
        *((node, node + step, 0) for node in range(35) for step in (1, -1)),
    ]
    assert _run_nearest_start(spark, edges) == _reference_bfs(edges)
