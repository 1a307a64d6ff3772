"""Toxicity scoring with a weighted lexicon, and training of that lexicon from labels.

Scoring is a single pass over the texts with no shuffle. Training adds the words and stems that are
far more frequent in toxic documents than in clean ones, regardless of language.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hustings.llm.documents import apply_text_udf, read_table
from hustings.llm.lexicon import Lexicon, normalize_words
from hustings.sources.workspace import temporary_steps, materialize

TOXICITY_THRESHOLD = 0.7

_STEM_LENGTHS = range(3, 9)
# Bin width for term densities when tuning the threshold.
_DENSITY_STEP = 1e-4


@dataclass(frozen=True)
class LexiconTrainingConfig:
    """Sampling and term selection settings for lexicon training.

    At most ``max_labels`` labelled documents are sampled, by a hash of their id. A term must occur
    in at least ``min_documents`` toxic documents, be over ``min_lift`` times as frequent there as
    in clean ones, and have a likelihood-ratio statistic of at least ``min_evidence``. Every such
    term is added to the lexicon, so its size is bounded by the vocabulary of the sample.

    Term counts are capped at ``max_uses`` per document, so that a single repetitive text cannot
    bias a term towards either class.
    """

    max_labels: int = 20_000
    min_documents: int = 2
    min_lift: float = 5.0
    min_evidence: float = 20.0
    max_uses: int = 4


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= TOXICITY_THRESHOLD``, else 0).

    The score increases with the density of lexicon terms in the whole text, and equals
    ``TOXICITY_THRESHOLD`` at the lexicon's threshold. Null and empty texts score 0. The score
    depends only on the text, so duplicate rows get the same score.
    """
    density = apply_text_udf(lexicon.density, "double")
    scored = docs.withColumn(
        "score", 1 - F.pow(1 - TOXICITY_THRESHOLD, density / lexicon.threshold)
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    config: LexiconTrainingConfig = LexiconTrainingConfig(),
) -> Lexicon:
    """Extend ``base_lexicon`` and tune its threshold on ``labels``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, and a document with
    conflicting labels is treated as toxic. Exact duplicates and most near duplicates count once.
    If either class has no words, ``base_lexicon`` is returned unchanged.
    """
    with temporary_steps():
        examples = materialize(
            _build_training_examples(docs, labels, config.max_labels)
        )
        word_counts = dict(examples.groupBy("toxic").sum("n_words").collect())
        if not (word_counts.get(True) and word_counts.get(False)):
            return base_lexicon
        terms = dict(base_lexicon.terms)
        for term, weight in _select_discriminative_terms(
            examples, word_counts[True], word_counts[False], config
        ).collect():
            terms[term] = max(weight, terms.get(term, 0.0))
        lexicon = replace(base_lexicon, terms=terms)
        return replace(lexicon, threshold=_find_best_threshold(examples, lexicon))


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a lexicon on the documents that are not ``held_out``, then score every document."""
    docs = read_table(spark, input_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    lexicon = fit_lexicon(
        docs, read_table(spark, input_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, lexicon)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labels)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sketch = apply_text_udf(_compute_minhash, "minhash long, n_words long").alias(
        "sketch"
    )
    return (
        labelled.select("toxic", "text", sketch)
        .groupBy("toxic", "sketch.minhash")
        .agg(F.min(F.struct("sketch.n_words", "text")).alias("example"))
        .select("toxic", "example.*")
    )


def _select_discriminative_terms(
    examples: DataFrame,
    n_toxic_words: int,
    n_clean_words: int,
    config: LexiconTrainingConfig,
) -> DataFrame:
    term_counts = apply_text_udf(
        partial(_count_terms, max_uses=config.max_uses), "map<string, int>"
    )
    doc_terms = examples.select("toxic", term_counts.alias("uses"))
    term_stats = (
        doc_terms.select("toxic", F.explode("uses").alias("term", "n"))
        .groupBy("term")
        .agg(
            F.count_if("toxic").alias("n_documents"),
            F.expr("sum(IF(toxic, n, 0)) AS in_toxic"),
            F.expr("sum(IF(toxic, 0, n)) AS in_clean"),
        )
    )
    toxic_count = F.col("in_toxic")
    clean_count = F.col("in_clean")
    lift = (toxic_count / n_toxic_words) / ((clean_count + 0.5) / n_clean_words)

    def compute_g_term(observed: Column, n_words: int) -> Column:
        expected = (toxic_count + clean_count) * (
            n_words / (n_toxic_words + n_clean_words)
        )
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    g_statistic = compute_g_term(toxic_count, n_toxic_words) + compute_g_term(
        clean_count, n_clean_words
    )
    return (
        term_stats.filter(F.col("n_documents") >= config.min_documents)
        .filter((lift > config.min_lift) & (g_statistic >= config.min_evidence))
        .select("term", 1 - config.min_lift / lift)
    )


def _find_best_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the median of the density thresholds that misclassify the fewest examples."""
    density_bin = F.floor(
        apply_text_udf(lexicon.density, "double") / _DENSITY_STEP
    ).alias("step")
    histogram = (
        examples.select("toxic", density_bin).groupBy("toxic", "step").count().collect()
    )
    # Change in the error count when the threshold is raised past each bin.
    error_deltas = np.zeros(max(row.step for row in histogram) + 1, np.int64)
    for toxic, bin_index, n_examples in histogram:
        error_deltas[bin_index] += n_examples if toxic else -n_examples
    if len(error_deltas) == 1:
        return lexicon.threshold
    errors = np.cumsum(error_deltas)
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] + 1) * _DENSITY_STEP


def _compute_minhash(text: bytes) -> tuple[int, int]:
    """Return the word-trigram MinHash, which near duplicates usually share, and the word count."""
    words = normalize_words(text)
    trigrams = zip(words, words[1:], words[2:]) if len(words) > 2 else [words]
    return min(map(xxh3_64_intdigest, map(b" ".join, trigrams))) >> 1, len(words)


def _count_terms(text: bytes, max_uses: int) -> list[tuple[str, int]]:
    words = [word.decode() for word in normalize_words(text)]
    term_counts = Counter(words)
    for length in _STEM_LENGTHS:
        term_counts.update(
            [f"{word[:length]}*" for word in words if len(word) >= length]
        )
    return [(term, min(n, max_uses)) for term, n in term_counts.items()]
