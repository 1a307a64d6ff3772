"""Line-level deduplication: remove later occurrences of repeated runs of lines.

Each line is represented by its 64-bit hash. A unique line cannot be part of a repeat and separates
its neighbours, so the suffix array is built only over contiguous segments of duplicate lines.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hustings.llm.documents import (
    IDENTITY_COLUMNS,
    NULL_ID,
    join_packed,
    identity,
    alias_columns,
    hint_shuffle_hash,
    apply_text_udf,
    read_table,
    unpack_with_text,
)
from hustings.llm.suffix_array import SuffixArray
from hustings.operators.joins import skew_join
from hustings.sources.workspace import temporary_steps, materialize

MIN_LINES = 3
MIN_WORDS = 50
MAX_COPIES = 4

_LINES_SCHEMA = """array<struct<
    number int, symbol long, words_before long, words_through long, is_worded boolean>>"""
_LETTER_OR_DIGIT = re.compile(r"[^\W_]")
_RUNS_SCHEMA = (
    "array<struct<first_line int, last_line int, n_words long, copy_of long>>"
)


def remove_duplicate_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Return every row with runs of lines that occur earlier in the corpus removed from its text.

    "Earlier" means in a document with a lower id, or higher up in the same document. A run is
    extended as far as it repeats, and removed if it has at least ``min_lines`` lines or
    ``min_words`` words, or spans the whole document. A line that has already occurred
    ``max_copies`` times is removed regardless of length, unless it has no letter or digit (e.g. a
    closing brace). Lines are trimmed before comparison. Blank lines are ignored, and removed only
    when inside a removed run. Only whole lines are compared, so a repeated passage within
    otherwise different lines is kept.

    ``repeated_runs`` lists the maximal runs: ``first_line`` and ``last_line`` (zero-based),
    ``n_words``, and ``copy_of``, the id of a document with an earlier occurrence.
    ``n_removed_lines`` is the number of lines these runs cover.

    Null text stays null, and a full duplicate becomes empty. Rows with the same id and text count
    as one document, not as duplicates; different texts with the same id are ordered by hash.
    """
    runs = _find_duplicate_runs(docs, min_lines, min_words, max_copies)
    joined = join_packed(docs, hint_shuffle_hash(runs), identity())
    has_runs = F.col("runs").isNotNull()
    joined = joined.withColumn("lines", F.when(has_runs, F.split("row.text", "\n")))
    joined = joined.withColumn(
        "kept", _lines_outside_runs(F.col("lines"), F.col("runs"))
    )
    return unpack_with_text(
        joined,
        F.when(has_runs, F.array_join("kept", "\n")).otherwise(F.col("row.text")),
        n_removed_lines=F.when(has_runs, F.size("lines") - F.size("kept")).otherwise(0),
        repeated_runs=F.coalesce("runs", F.array().cast(_RUNS_SCHEMA)),
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text with duplicate runs removed, plus details of the removed runs."""
    return remove_duplicate_runs(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )


def _find_duplicate_runs(
    docs: DataFrame, min_lines: int, min_words: int, max_copies: int
) -> DataFrame:
    """Return the sorted duplicate ``runs`` of each document that has any, excluding nested runs."""
    with temporary_steps() as materialize_result:
        lines = materialize(_find_duplicate_lines(docs))
        repeats = SuffixArray.build(lines).earlier_copies()
        # Repeats that end on the same line are suffixes of the longest one.
        runs = repeats.groupBy(F.expr("at + length - 1 AS last")).agg(
            F.min("at").alias("at"), F.min_by("source", "at").alias("source")
        )
        runs = runs.withColumn("is_surplus", F.lit(False)).unionByName(
            _find_excess_copies(lines, max_copies)
        )
        run_starts = lines.selectExpr(
            "at", *IDENTITY_COLUMNS, "number AS first_line", "words_before"
        )
        run_ends = lines.selectExpr(
            "at AS last", "number AS last_line", "words_through", "all_words"
        )
        is_long = F.expr(f"last - at + 1 >= {min_lines} OR n_words >= {min_words}")
        doc_window = Window.partitionBy(*IDENTITY_COLUMNS).orderBy("at", F.desc("last"))
        max_previous_end = F.max("last").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        runs = (
            runs.join(run_ends, "last")
            .join(run_starts, "at")
            .withColumn("n_words", F.col("words_through") - F.col("words_before"))
            .filter(is_long | F.expr("n_words = all_words OR is_surplus"))
        )
        source_docs = lines.selectExpr(
            "at AS source", f"nullif(id, {NULL_ID}) AS copy_of"
        )
        runs = skew_join(runs, source_docs, ["source"], "inner", ["at"])
        runs = runs.withColumn("covered", max_previous_end).filter(
            "covered IS NULL OR last > covered"
        )
        run = F.struct("first_line", "last_line", "n_words", "copy_of")
        return materialize_result(
            runs.groupBy(*IDENTITY_COLUMNS).agg(
                F.sort_array(F.collect_list(run)).alias("runs")
            )
        )


def _find_excess_copies(lines: DataFrame, max_copies: int) -> DataFrame:
    """Return each occurrence of a line after the first ``max_copies`` as a single-line run."""
    lines = lines.filter("is_worded")
    # Spark also applies the window limit before the shuffle, so a frequent line does not cause skew.
    occurrence = F.row_number().over(Window.partitionBy("symbol").orderBy("at"))
    earliest = lines.select("symbol", "at", occurrence.alias("nth")).filter(
        F.col("nth") <= max_copies
    )
    cutoffs = earliest.groupBy("symbol").agg(
        F.min("at").alias("source"), F.max("at").alias("limit"), F.count("*").alias("n")
    )
    cutoffs = materialize(cutoffs.filter(F.col("n") == max_copies))
    excess = skew_join(lines, cutoffs, ["symbol"], "inner", ["at"]).filter("at > limit")
    return excess.selectExpr("at AS last", "at", "source", "true AS is_surplus")


def _find_duplicate_lines(docs: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, as input sequences for the suffix array."""
    parsed = materialize(
        docs.select(
            *alias_columns(identity()),
            apply_text_udf(_parse_lines, _LINES_SCHEMA).alias("lines"),
        )
    )
    distinct_docs = parsed.distinct().withColumn(
        "all_words", F.array_max("lines.words_through")
    )
    lines = distinct_docs.select(
        *IDENTITY_COLUMNS, "all_words", F.posexplode("lines").alias("place", "line")
    )
    lines = lines.select(*IDENTITY_COLUMNS, "all_words", "place", "line.*")
    duplicate_hashes = (
        lines.groupBy("symbol").count().filter("count > 1").select("symbol")
    )
    lines = materialize(
        skew_join(lines, duplicate_hashes, ["symbol"], "left_semi", IDENTITY_COLUMNS)
    )

    doc_window = Window.partitionBy(*IDENTITY_COLUMNS).orderBy("place")
    segment_window = Window.partitionBy(*IDENTITY_COLUMNS, "stretch")
    return (
        lines.repartitionByRange(*IDENTITY_COLUMNS)
        .withColumn("stretch", F.col("place") - F.row_number().over(doc_window))
        .withColumn("before", F.col("place") - F.min("place").over(segment_window))
        .withColumn(
            "remaining", F.max("place").over(segment_window) - F.col("place") + 1
        )
        .sortWithinPartitions(*IDENTITY_COLUMNS, "place")
        .withColumn("at", F.monotonically_increasing_id())
        .drop("stretch", "place")
    )


def _parse_lines(text: bytes) -> list[tuple[int, int, int, int]]:
    lines, words_before = [], 0
    for line_number, line in enumerate(text.split(b"\n")):
        if n_words := len(line.split()):
            line_hash = xxh3_64_intdigest(line.strip()) - (1 << 63)
            has_alphanumeric = bool(
                _LETTER_OR_DIGIT.search(line.decode(errors="replace"))
            )
            lines.append(
                (
                    line_number,
                    line_hash,
                    words_before,
                    words_before + n_words,
                    has_alphanumeric,
                )
            )
            words_before += n_words
    return lines


def _lines_outside_runs(lines: Column, runs: Column) -> Column:
    """Return the lines before, between and after the runs."""

    def slice_gap(index: Column) -> Column:
        start = F.coalesce(F.get(runs, index - 1)["last_line"] + 1, F.lit(0))
        end = F.coalesce(F.get(runs, index)["first_line"], F.size(lines))
        return F.slice(lines, start + 1, F.greatest(end - start, F.lit(0)))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.array_size(runs)), slice_gap))
