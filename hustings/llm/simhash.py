"""Near-duplicate removal by SimHash fingerprints (Charikar, STOC 2002).

Texts are scanned once to compute their fingerprints. Fingerprints are deduplicated before the
similarity search, so a group of exact duplicates is a single point regardless of its size.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hustings.llm.components import connected_components
from hustings.llm.documents import (
    IDENTITY_COLUMNS,
    NULL_ID,
    join_packed,
    identity,
    alias_columns,
    hint_shuffle_hash,
    apply_text_udf,
    read_table,
    unpack,
)
from hustings.llm.vantage import FINGERPRINT_BITS, SHARD_ROWS, find_spanning_edges
from hustings.operators.joins import skew_join
from hustings.sources.workspace import temporary_steps, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of ``text``: each bit is a majority vote of the shingles' XXH64 hashes.

    A bit is set only if over half of the hashes have it set. ASCII letters are lowercased and words
    are split on ASCII whitespace. Repeated shingles count once per occurrence. A text shorter than
    a shingle is treated as a single shingle; a text with no words hashes to 0.
    """
    return apply_text_udf(
        partial(_compute_simhash, shingle_words=shingle_words), "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the minimum id in the connected component, and is null
    only if all its ids are null. Null and empty texts have fingerprint 0 and are matched like any
    other text.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, shard_rows)
    min_id = F.nullif(F.col("first.id"), F.lit(NULL_ID))
    return groups.select("doc_id", "fingerprint", min_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Keep only the row with the minimum id in each group from :func:`find_near_duplicate_groups`.

    Ties on id are broken deterministically by row content.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, shard_rows)
    is_first = F.bool_or(F.struct(*IDENTITY_COLUMNS) == F.col("first")).alias(
        "is_first"
    )
    identity_counts = groups.groupBy(*IDENTITY_COLUMNS).agg(
        is_first, F.count("*").alias("n_rows")
    )
    # Materialize only the keys that need handling: documents to drop, and retained ones that repeat.
    duplicate_keys = materialize(
        identity_counts.filter("NOT is_first OR n_rows > 1").drop("n_rows")
    )
    unique_rows = join_packed(
        docs, hint_shuffle_hash(duplicate_keys), identity(), "left_anti"
    ).select("row")
    retained_keys = duplicate_keys.filter("is_first")
    if retained_keys.isEmpty():
        return unpack(unique_rows)
    deduplicated_rows = (
        join_packed(docs, retained_keys, identity(), "left_semi")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return unpack(unique_rows.union(deduplicated_rows.select("row")))


def simhash_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's fingerprint, as 16 hex digits, and its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, input_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return each row's identity and fingerprint, plus its group's minimum identity as ``first``."""
    fingerprint_col = fingerprint(shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select("doc_id", *alias_columns(identity()), fingerprint_col)
    )
    with temporary_steps() as persist_result:
        nodes = fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*IDENTITY_COLUMNS)).alias("first")
        )
        edges = find_spanning_edges(fingerprints, max_distance, shard_rows)
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        nodes = nodes.join(components, "fingerprint", "left").select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
        representatives = nodes.groupBy("component").agg(F.min("first").alias("first"))
        nodes = skew_join(
            nodes.drop("first"),
            representatives,
            ["component"],
            "inner",
            ["fingerprint"],
        )
        nodes = persist_result(nodes.select("fingerprint", "first"))
    return skew_join(fingerprints, nodes, ["fingerprint"], "inner", IDENTITY_COLUMNS)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])
