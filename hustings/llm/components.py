"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the lowest hash among itself and its neighbours.
This shrinks any graph, including a long chain, by a constant factor, so it takes O(log n) iterations.
Neighbours are only aggregated, never collected into a list, so one component may contain most nodes.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hustings.operators.joins import skew_join
from hustings.sources.workspace import temporary_steps, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the undirected edges ``a`` - ``b``.

    Each component is labelled with the id of one of its nodes.
    """
    with temporary_steps() as keep_result:
        edges, mappings = materialize(edges.select("a", "b")), []
        for seed in count():
            mappings.append(materialize(_pick_min_hash_neighbours(edges, seed)))
            observation = Observation()
            contracted = _contract_edges(edges, mappings[-1])
            edges = materialize(
                contracted.observe(observation, F.count("*").alias("links"))
            )
            if not observation.get["links"]:
                break

        components = mappings.pop()
        for mapping in reversed(mappings):
            final_labels = components.selectExpr(
                "node AS component", "component AS final"
            )
            components = skew_join(
                mapping, final_labels, ["component"], "left", ["node"]
            ).selectExpr("node", "coalesce(final, component) AS component")
        return keep_result(components)


def _pick_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS lower"
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", min_hash_endpoint)
    return endpoints.groupBy("node").agg(
        F.expr(f"min_by(lower, xxhash64(lower, {seed})) AS component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    mapping = mapping.withColumnRenamed("node", "a")
    for _ in range(2):
        # Relabel one endpoint and reverse the edge, so that two passes relabel both.
        edges = skew_join(edges, mapping, ["a"], "inner", ["b"])
        edges = edges.selectExpr("b AS a", "component AS b")
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
