"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hustings.operators.joins import skew_join
from hustings.session import get_fixed_partition_count
from hustings.sources.workspace import checkpoint_rows

DAMPING = 0.85
# Nodes with more outgoing links than this are salted across several tasks.
LINKS_PER_SLICE = 100_000

_SALTED_SOURCE_KEY = ["source", "slice"]


def pagerank(nodes: DataFrame, links: DataFrame, iterations: int) -> DataFrame:
    """Return ``node`` and ``score`` after exactly ``iterations`` steps from uniform initial scores.

    ``links`` has ``source``, ``target`` and a positive ``weight``. Dangling nodes distribute their
    score evenly over all nodes, so scores sum to 1. Each score is stored as the node's incoming
    contributions plus a base score shared by all nodes, so an iteration involves only linked nodes.
    The links are partitioned once, and only the scores are shuffled after that.
    """
    n_nodes = max(nodes.count(), 1)
    transitions = checkpoint_rows(_normalize_edge_weights(links))
    transitions = transitions.repartition(
        get_fixed_partition_count(links.sparkSession), *_SALTED_SOURCE_KEY
    )
    transitions = transitions.sortWithinPartitions(_SALTED_SOURCE_KEY).persist()
    contributions = links.selectExpr("target", "1L AS slices", "0D AS amount").limit(0)
    base_score = 1 / n_nodes
    try:
        for _ in range(iterations):
            contributions, total = _step(transitions, contributions, base_score)
            base_score = (1 - total) / n_nodes
    finally:
        transitions.unpersist()
    scored = nodes.join(
        contributions.withColumnRenamed("target", "node"), "node", "left"
    )
    return scored.select(
        "node", (F.coalesce("amount", F.lit(0.0)) + base_score).alias("score")
    )


def _normalize_edge_weights(links: DataFrame) -> DataFrame:
    """Compute each link's damped transition probability, ``share``, and its salt columns.

    ``slice`` is the link's salt bucket, and ``slices`` is its target's number of salt buckets.
    """
    source_stats = links.groupBy("source").agg(
        F.sum("weight").alias("total"),
        F.ceil(F.count("*") / LINKS_PER_SLICE).alias("slices"),
    )
    transitions = skew_join(
        links, source_stats, ["source"], "inner", ["target"]
    ).select(
        "source",
        F.pmod(F.xxhash64("target"), "slices").alias("slice"),
        "target",
        (DAMPING * F.col("weight") / F.col("total")).alias("share"),
    )
    target_slices = source_stats.selectExpr("source AS target", "slices")
    return skew_join(transitions, target_slices, ["target"], "left", ["source"]).fillna(
        {"slices": 1}
    )


def _step(
    transitions: DataFrame, contributions: DataFrame, base_score: float
) -> tuple[DataFrame, float]:
    """Run one iteration, returning each target's incoming ``amount`` and the overall total."""
    source_scores = contributions.selectExpr(
        "target AS source", "explode(sequence(0, slices - 1)) AS slice", "amount"
    )
    contribution_sum = F.expr(
        f"sum(share * (coalesce(amount, 0) + {base_score!r}D)) AS amount"
    )
    joined = transitions.join(source_scores.hint("merge"), _SALTED_SOURCE_KEY, "left")
    new_contributions = joined.groupBy("target", "slices").agg(contribution_sum)
    observation = Observation()
    new_contributions = checkpoint_rows(
        new_contributions.observe(observation, F.sum("amount").alias("total"))
    )
    return new_contributions, observation.get["total"] or 0.0
