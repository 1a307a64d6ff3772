"""Group rare spelling variants under frequent words at edit distance 1.

Neighbours are looked up in a trie of letter-group counts, see :mod:`hustings.llm.letter_trie`.
Spark sorts the words in trie order and range-partitions them into equal-sized shards, so a skewed
branch cannot overload a task. The first path of each shard goes into a small top-level trie that
serves as a routing index. Each word searches that index first and is shuffled only to the shards
within its distance budget.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.letter_trie import (
    SIDES,
    Trie,
    WordBatch,
    find_near_pairs,
    expand_ranges,
)
from hustings.operators.joins import skew_join
from hustings.operators.ordering import with_row_number
from hustings.sources.workspace import temporary_steps, materialize

# Bounds the routing index sent to every task. Beyond this count, the shard size grows instead.
MAX_SHARDS = 1 << 16

# Number of query words per vectorized trie search.
_QUERY_BATCH_SIZE = 100_000
_WORD_SCHEMA = "word string, n long"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Spelling:
    """Configuration for word tokenization and variant detection.

    A word is a maximal run of the regex character class ``letters``, with ASCII letters lowercased.
    It is included if it has at least ``min_length`` code points and ``min_count`` occurrences. It
    is a variant of a neighbouring word that is at least ``min_ratio`` times as frequent.

    ``n_groups`` (the number of letter groups) and ``shard_paths`` (paths per shard) affect only
    performance, not the result.
    """

    letters: str = r"[A-Za-zÀ-ÿ]"
    min_length: int = 6
    min_count: int = 5
    min_ratio: int = 5
    n_groups: int = 8
    shard_paths: int = 100_000

    def __post_init__(self) -> None:
        if self.min_ratio <= 1:
            raise ValueError("a form must be more frequent than its variants")


def explode_words(docs: DataFrame, spelling: Spelling = Spelling()) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each word in the full text that meets ``min_length``.

    Null and empty texts produce no rows. Duplicate input rows are not deduplicated.
    """
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowercase_text = F.translate("text", uppercase, uppercase.lower())
    words = F.regexp_extract_all(
        lowercase_text, F.lit(f"{spelling.letters}{{{spelling.min_length},}}+"), 0
    )
    return docs.select("doc_id", F.explode(words).alias("word"))


def group_variants(
    occurrences: DataFrame, spelling: Spelling = Spelling()
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each ``word``.

    ``n`` is the word's occurrence count. Two words are neighbours if they differ by the insertion,
    deletion or substitution of one code point, and ``n_near`` is the word's neighbour count.
    ``form`` is its most frequent neighbour (ties broken by code-point order) if that neighbour
    meets ``min_ratio``; otherwise ``form`` and ``form_n`` are null. ``root`` is found by following
    ``form`` transitively and may be the word itself.

    Null words and other columns are ignored. Empty input produces an empty result.
    """
    with temporary_steps() as persist_result:
        valid_occurrences = occurrences.filter(F.length("word") >= spelling.min_length)
        counts = valid_occurrences.groupBy("word").agg(F.count("*").alias("n"))
        words = materialize(counts.filter(F.col("n") >= spelling.min_count))

        symmetric_pairs = find_near_word_pairs(words, spelling).selectExpr(
            "stack(2, word, near, near_n, near, word, n) AS (word, near, near_n)"
        )
        neighbours = symmetric_pairs.groupBy("word").agg(
            F.count("*").alias("n_near"),
            F.expr("min(struct(-near_n, near, near_n)) AS best"),
        )
        is_variant = F.col("best.near_n") >= spelling.min_ratio * F.col("n")
        forms = words.join(neighbours, "word", "left").select(
            *("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near")),
            F.when(is_variant, F.col("best.near")).alias("form"),
            F.when(is_variant, F.col("best.near_n")).alias("form_n"),
        )
        forms = materialize(forms)
        with_roots = forms.join(
            _resolve_roots(forms, spelling.min_ratio), "word", "left"
        )
        root = F.coalesce("root", "word").alias("root")
        return persist_result(
            with_roots.select("word", "form", root, "n", "n_near", "form_n")
        )


def find_near_word_pairs(
    words: DataFrame, spelling: Spelling = Spelling()
) -> DataFrame:
    """Return each pair of words at edit distance 1 exactly once.

    ``words`` must be materialized, with one row per distinct ``word`` and its count ``n``. The
    second word of each pair is returned as ``near``, with its count as ``near_n``.
    """
    words, groups = words.select("word", "n"), _build_letter_groups(
        words, spelling.n_groups
    )
    n_groups = int(groups.max()) + 1

    def add_trie_paths(batches: Batches) -> Batches:
        for batch in batches:
            word_batch = WordBatch(batch["word"], groups)
            yield from (
                batch.append_column("path", word_batch.paths(side)) for side in SIDES
            )

    with_paths = words.mapInArrow(add_trie_paths, f"{_WORD_SCHEMA}, path binary")
    entries = with_row_number(materialize(with_paths), ["path", "word"], "position")
    shard_size = max(spelling.shard_paths, math.ceil(entries.count() / MAX_SHARDS))
    entries = entries.withColumn("shard", F.expr(f"int(position DIV {shard_size})"))
    boundaries = (
        entries.filter(F.col("position") % shard_size == 0)
        .select("path")
        .toArrow()["path"]
        .sort()
    )

    def route_to_shards(batches: Batches) -> Batches:
        trie = Trie(boundaries, n_groups)
        for batch in batches:
            ranges = trie.search(WordBatch(batch["word"], groups), with_dead_ends=True)
            # A position between two boundaries is in one shard; a range of k boundaries spans k + 1.
            candidates = expand_ranges(ranges._replace(stop=ranges.stop + 1))
            routing_keys = [
                pc.unique(pa.array(shard * len(batch) + query))
                for query, shard in candidates
            ]
            shard, query = np.divmod(
                pc.unique(pa.chunked_array(routing_keys)).to_numpy(), len(batch)
            )
            yield batch.take(query).append_column("shard", pa.array(shard, pa.int32()))

    n_shards = len(boundaries) + 1
    queries = words.repartition(n_shards, "word").mapInArrow(
        route_to_shards, f"{_WORD_SCHEMA}, shard int"
    )
    combined = entries.drop("position").unionByName(queries, allowMissingColumns=True)
    shards = combined.repartitionById(n_shards, "shard").sortWithinPartitions(
        F.asc_nulls_last("path")
    )
    return shards.mapInArrow(
        partial(_search_shard, groups), f"{_WORD_SCHEMA}, near string, near_n long"
    )


def _search_shard(groups: np.ndarray, batches: Batches) -> Batches:
    """Build a trie from the shard's entries and probe it with the streamed query rows.

    Entries must come first, sorted by path, followed by the queries, whose path is null.
    """
    entry_batches, trie = [], None
    for batch in _coalesce_batches(batches):
        n_entries = len(batch) - batch["path"].null_count
        if trie is None:
            entry_batches.append(batch[:n_entries])
            if n_entries == len(batch):
                continue
            entries = pa.concat_batches(entry_batches)
            indexed_words = WordBatch(entries["word"], groups)
            trie = Trie(entries["path"], int(groups.max()) + 1)
        queries = batch[n_entries:]
        for query_indices, entry_indices in find_near_pairs(
            WordBatch(queries["word"], groups), indexed_words, trie
        ):
            sides = ((queries, query_indices), (entries, entry_indices))
            columns = [
                side[name].take(indices)
                for side, indices in sides
                for name in ("word", "n")
            ]
            yield pa.record_batch(columns, ["word", "n", "near", "near_n"])


def _coalesce_batches(batches: Batches) -> Batches:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _QUERY_BATCH_SIZE:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _build_letter_groups(words: DataFrame, n_groups: int) -> np.ndarray:
    """Map each code point to a group, balancing the total frequency across groups.

    The number of rows collected to the driver is bounded by the number of Unicode code points.
    """
    letters = words.selectExpr("explode(split(word, '')) AS letter").groupBy(
        F.ascii("letter")
    )
    counts = sorted(letters.count().collect(), key=lambda row: (-row[1], row[0]))
    groups = np.zeros(
        max((code_point for code_point, _ in counts), default=0) + 1, np.uint8
    )
    group_totals = np.zeros(n_groups, np.int64)
    for code_point, count in counts:
        groups[code_point] = group_totals.argmin()
        group_totals[groups[code_point]] += count
    return groups


def _resolve_roots(forms: DataFrame, min_ratio: int) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, using pointer doubling.

    Each hop multiplies ``n`` by at least ``min_ratio``, so chains are short.
    """
    edges = forms.dropna(subset="form")
    [max_depth] = edges.select(
        F.log(float(min_ratio), F.max("form_n") / F.min("n"))
    ).first()
    roots = edges.selectExpr("word", "form AS root")
    for _ in range(math.ceil(math.log2(max_depth or 1))):
        next_hops = roots.toDF("root", "further")
        joined = skew_join(roots, next_hops, ["root"], "left", ["word"])
        roots = materialize(
            joined.selectExpr("word", "coalesce(further, root) AS root")
        )
    return roots
