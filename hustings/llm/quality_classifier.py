"""Quality classifier using gradient-boosted trees over document-level text statistics.

Texts are scanned once and never shuffled. Training uses every labelled document, but transfers only
the statistics and their histograms.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm.boosting import (
    BoostedTrees,
    BoostingConfig,
    as_matrix,
    fit_boosted_trees,
)
from hustings.llm.documents import read_table
from hustings.llm.text_statistics import STATISTICS, with_statistics
from hustings.operators.frames import create_local_df
from hustings.operators.joins import skew_join
from hustings.sources.workspace import temporary_steps, materialize

QUALITY_THRESHOLD = 0.3

# Each task sends a full histogram per pass, so it needs enough rows to amortize that cost.
_EXAMPLES_PER_TASK = 16_000
_TREE_SCHEMA = "tree int, base double, feature array<string>, threshold array<double>, value array<double>"


def fit_quality_model(
    doc_stats: DataFrame, labels: DataFrame, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Train on :func:`with_statistics` output and ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    Null ids and labels are ignored. Documents with identical statistics, such as duplicates, are
    merged into one example whose target is their mean label; conflicting labels for a document are
    averaged too. A heavily duplicated text therefore carries no extra weight. With no training
    examples, every score is 0.5.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    targets = labels_by_doc.agg(F.avg(F.col("quality").cast("int")).alias("target"))
    features = doc_stats.select("doc_id", F.col("statistics").alias("features"))
    labelled = skew_join(features, targets, ["doc_id"], "inner", ["features"])
    with temporary_steps():
        examples = materialize(
            labelled.groupBy("features").agg(F.avg("target").alias("target"))
        )
        examples = materialize(
            examples.repartition(1 + examples.count() // _EXAMPLES_PER_TASK)
        )
        return fit_boosted_trees(examples, len(STATISTICS), config)


def score_quality(doc_stats: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``score``, the probability of good quality, and the ``predicted`` label.

    ``predicted`` is 1 when ``score`` is at least ``QUALITY_THRESHOLD``. ``doc_stats`` is the output
    of :func:`with_statistics`. Scores depend only on the text, so duplicate rows get the same
    score, and null text scores the same as empty text.
    """

    @F.arrow_udf("double")
    def predict_proba(statistics: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(as_matrix(statistics, len(STATISTICS))))

    scored = doc_stats.withColumn("score", predict_proba("statistics"))
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def save_quality_model(spark: SparkSession, model: BoostedTrees, path: str) -> None:
    """Write the model to a new ``path`` as Parquet: one row per tree, features stored by name."""
    arrays = np.take(STATISTICS, model.feature), model.threshold, model.value
    trees = enumerate(zip(*(array.tolist() for array in arrays)))
    trees_df = create_local_df(
        spark, ((index, model.base, *tree) for index, tree in trees), _TREE_SCHEMA
    )
    trees_df.coalesce(1).write.parquet(path)


def load_quality_model(spark: SparkSession, path: str) -> BoostedTrees:
    """Load a saved model for scoring unlabelled data. Raise ``ValueError`` on unknown features."""
    trees = (
        spark.read.schema(_TREE_SCHEMA)
        .parquet(path)
        .toArrow()
        .sort_by("tree")
        .to_pydict()
    )
    if unknown := set().union(*trees["feature"]).difference(STATISTICS):
        raise ValueError(
            f"the model needs unknown statistics: {', '.join(sorted(unknown))}"
        )
    feature_indices = [list(map(STATISTICS.index, names)) for names in trees["feature"]]
    arrays = map(np.array, (feature_indices, trees["threshold"], trees["value"]))
    return BoostedTrees(trees["base"][0], *arrays)


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train on the labelled documents that are not ``held_out``, then score every document."""
    docs, labels = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    doc_stats = materialize(with_statistics(docs).select("doc_id", "statistics"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_quality(
        doc_stats, fit_quality_model(doc_stats, labels.filter(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
