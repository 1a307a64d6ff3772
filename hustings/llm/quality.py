"""Rule-based quality filtering: remove boilerplate lines and reject documents left too short.

A line is boilerplate if it occurs in too many documents from the same host. Texts are scanned once
to build a compact table of statistics and line hashes; all aggregation runs on that table.
"""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hustings.llm.documents import (
    join_packed,
    identity,
    alias_columns,
    hint_shuffle_hash,
    apply_text_udf,
    read_table,
    unpack_with_text,
)
from hustings.operators.joins import skew_join
from hustings.sources.workspace import materialize

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 5

_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = string.punctuation.encode()
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in STATISTICS),
        "line_hashes array<long>, line_words array<int>",
    ]
)
# Identifies a distinct text on a host. Exact duplicates count as one document in line frequencies.
_CONTENT_KEY = ["host", "digest", "n_words"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for filtering documents and lines.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated 5-grams.

    A line is shared if it occurs in more than ``max_line_documents`` documents from the host. It
    is removed if more than that many of them are independent, meaning they have at least
    ``min_words`` words, and ``min_own_share`` of their words, outside shared lines. Near-duplicates
    are not independent, so they keep their common text regardless of host size. A line with fewer
    than ``min_line_words`` words can recur by chance, so it must also occur in more than
    ``max_line_share`` of the host's documents.

    A document is rejected if line removal leaves fewer than ``min_words`` words, or less than
    ``min_remaining_share`` of its original words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 3
    max_line_share: float = 0.01
    min_remaining_share: float = 0.25
    min_line_words: int = 3
    min_own_share: float = 0.5


def evaluate_documents(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS`` and the verdict columns for each input row.

    The verdict columns are ``base_failed``, ``kept``, ``removed_lines`` (zero-based line numbers)
    and ``n_removed_words``. Words are split on ASCII whitespace. Line comparison ignores case,
    ASCII punctuation and spacing, and treats all digits as equal. Lines that are empty after this
    normalization are kept.

    Null hosts are grouped as one host. Null and empty texts fail the base rules. Duplicate rows
    and exact duplicate texts count as one document and share its verdict, so duplication alone
    never causes a rejection; choosing among duplicates is left to deduplication.
    """
    verdict_cols = ["base_failed", "kept", "removed_lines", "n_removed_words"]
    return _compute_verdicts(docs, host_col, rules).select(
        "doc_id", *STATISTICS, *verdict_cols
    )


def apply_quality_rules(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_documents`, with boilerplate lines removed."""
    join_key = _key(host_col)
    changes = _compute_verdicts(docs, host_col, rules).filter(
        "NOT kept OR n_removed_words > 0"
    )
    changes = materialize(changes.select(*join_key, "kept", "removed_lines").distinct())
    valid_docs = join_packed(docs, hint_shuffle_hash(changes), join_key).filter(
        "kept IS NOT FALSE"
    )
    removed_indices = F.col("removed_lines")
    lines = F.split("row.text", "\n")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), removed_indices
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    return unpack_with_text(
        valid_docs.withColumn("lines", F.when(removed_indices.isNotNull(), lines)),
        F.when(removed_indices.isNull(), F.col("row.text")).otherwise(cleaned_text),
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the statistics and verdict for every document, using ``source`` as the host."""
    return evaluate_documents(read_table(spark, input_dir, "documents"))


def _key(host_col: str) -> dict[str, Column]:
    return identity() | {"host": F.xxhash64(host_col)}


def _compute_verdicts(docs: DataFrame, host_col: str, rules: QualityRules) -> DataFrame:
    metrics_col = apply_text_udf(_compute_metrics, _METRICS_SCHEMA).alias("measures")
    metrics = docs.select("doc_id", *alias_columns(_key(host_col)), metrics_col)
    metrics = materialize(metrics.select("doc_id", *_key(host_col), "measures.*"))
    joined = skew_join(
        metrics, _find_boilerplate_lines(metrics, rules), _CONTENT_KEY, "left", ["id"]
    )

    n_words = F.col("n_words")
    n_removed = F.coalesce("n_removed_words", F.lit(0))
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    min_remaining_words = F.greatest(
        F.lit(rules.min_words), rules.min_remaining_share * n_words
    )
    return joined.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (n_words - n_removed >= min_remaining_words),
            "removed_lines": F.coalesce("removed_lines", F.array().cast("array<int>")),
            "n_removed_words": n_removed,
        }
    )


def _find_boilerplate_lines(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the lines that exceed the frequency thresholds, for each text that has any."""
    texts = metrics.select(*_CONTENT_KEY, "line_hashes", "line_words").distinct()
    line_structs = F.arrays_zip(
        F.col("line_hashes").alias("hash"), F.col("line_words").alias("words")
    )
    lines = texts.select(
        *_CONTENT_KEY, F.posexplode(line_structs).alias("number", "line")
    )
    lines = lines.select(*_CONTENT_KEY, "number", "line.*").filter("hash IS NOT NULL")

    doc_frequencies = (
        texts.select("host", F.explode(F.array_distinct("line_hashes")).alias("hash"))
        .groupBy("host", "hash")
        .agg(F.count("*").alias("n_documents"))
        .filter(F.col("n_documents") > rules.max_line_documents)
    )
    host_thresholds = texts.groupBy("host").agg(
        (rules.max_line_share * F.count("*")).alias("limit")
    )
    shared_hashes = skew_join(
        doc_frequencies, host_thresholds, ["host"], "inner", ["hash"]
    )
    shared_hashes = materialize(
        shared_hashes.selectExpr("host", "hash", "n_documents > limit AS is_widespread")
    )
    lines = materialize(
        skew_join(lines, shared_hashes, ["host", "hash"], "inner", ["digest"])
    )
    boilerplate_hashes = materialize(_filter_common_across_texts(lines, rules))

    boilerplate_lines = skew_join(
        lines, boilerplate_hashes, ["host", "hash"], "left_semi", ["digest"]
    )
    return boilerplate_lines.groupBy(_CONTENT_KEY).agg(
        F.sort_array(F.collect_list("number")).alias("removed_lines"),
        F.sum("words").alias("n_removed_words"),
    )


def _filter_common_across_texts(
    shared_lines: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the hashes of shared lines found in too many independent texts to recur by chance."""
    is_candidate = F.col("is_widespread") | (F.col("words") >= rules.min_line_words)
    candidate_hashes = F.collect_set(F.when(is_candidate, F.col("hash")))
    texts = shared_lines.groupBy(_CONTENT_KEY).agg(
        F.sum("words").alias("words"), candidate_hashes.alias("hashes")
    )
    min_unshared_words = F.greatest(
        F.lit(rules.min_words), rules.min_own_share * F.col("n_words")
    )
    return (
        texts.filter(F.col("n_words") - F.col("words") >= min_unshared_words)
        .select("host", F.explode("hashes").alias("hash"))
        .groupBy("host", "hash")
        .count()
        .filter(F.col("count") > rules.max_line_documents)
        .drop("count")
    )


def _compute_metrics(text: bytes) -> tuple:
    words, lines = text.split(), text.split(b"\n")
    line_word_counts = [len(line.split()) for line in lines]
    non_blank_lines = [
        line for line, n_words in zip(lines, line_word_counts) if n_words
    ]
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(non_blank_lines) - len(set(non_blank_lines)),
        _count_repeat_words(words),
        _line_hashes(text),
        line_word_counts,
    )


def _count_repeat_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return REPEAT_WINDOW + sum(
        min(REPEAT_WINDOW, b - a) for a, b in zip(starts, starts[1:])
    )


def _line_hashes(text: bytes) -> list[int | None]:
    normalized = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_DIGITS_TO_ZERO, _PUNCTUATION)
    )
    lines = (b" ".join(line.split()) for line in normalized.split(b"\n"))
    return [xxh3_64_intdigest(line) - (1 << 63) if line else None for line in lines]
