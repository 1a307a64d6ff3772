"""Multi-source shortest paths in a directed graph that consists mostly of long chains.

Traversing a chain edge by edge would take one Spark job per edge. This module uses pointer jumping
instead: every node points to an ancestor and, on each iteration, adopts that ancestor's pointer,
which halves all chains at once. A node with several pointers is not jumped over, so the table never
grows; once its pointers converge on one ancestor they merge, and it becomes part of a chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hustings.operators.joins import skew_join
from hustings.sources.workspace import materialize

# Exceeds any real path length: a pointer that gets this long belongs to an unreachable cycle.
_INFINITE_DISTANCE = 1 << 60


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``length`` and ``origin`` of the shortest path to every reachable node.

    Edges are directed from ``via`` to ``node``. An edge with a null ``via`` starts a path and sets
    its ``origin``. Ties in length are broken by the smallest origin.
    """
    initial_edges = edges.selectExpr(
        "node",
        "via",
        "1L AS length",
        "IF(via IS NULL, origin, NULL) AS origin",
        "true AS is_new",
    )
    state, should_continue = _keep_shortest_edges(initial_edges)
    while should_continue:
        state, should_continue = _keep_shortest_edges(_jumped(state))
    return state.filter("via IS NULL").drop("via")


def _jumped(state: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, returning known paths, extended paths and updated pointers."""
    ancestors = state.groupBy(F.col("node").alias("ancestor")).agg(
        F.expr("min(IF(via IS NULL, struct(length, origin), NULL)) AS path"),
        F.expr("min(IF(via IS NULL, NULL, struct(via, length))) AS pointer"),
        F.expr("count(via) AS n_pointers"),
    )
    pointers = state.filter("via IS NOT NULL").selectExpr(
        "node", "via AS ancestor", "length AS gap"
    )
    candidates = skew_join(
        pointers, ancestors, ["ancestor"], "inner", ["node"]
    ).selectExpr(
        "node",
        """stack(3,
            NULL, gap + path.length, path.origin,
            pointer.via, IF(n_pointers = 1, gap + pointer.length, NULL), NULL,
            ancestor, IF(n_pointers > 1, gap, NULL), NULL
        ) AS (via, length, origin)""",
        "true AS is_new",
    )
    known_paths = state.filter("via IS NULL").withColumn("is_new", F.lit(False))
    return known_paths.unionByName(
        candidates.filter(F.col("length") < _INFINITE_DISTANCE)
    )


def _keep_shortest_edges(candidates: DataFrame) -> tuple[DataFrame, bool]:
    """Keep the shortest of any parallel edges, and report whether another iteration is needed."""
    shortest_edges = (
        candidates.filter("NOT (node <=> via)")
        .groupBy("node", "via")
        .agg(F.expr("min(struct(length, origin, is_new)) AS best"))
        .select("node", "via", "best.*")
    )
    observation = Observation()
    metrics = [
        F.expr("count_if(is_new AND via IS NULL) AS new_paths"),
        F.expr("count(via) AS open"),
    ]
    # A checkpoint would preserve Spark's size estimate, which the self-join squares every iteration.
    state = materialize(shortest_edges.observe(observation, *metrics).drop("is_new"))
    return state, all(observation.get.values())
