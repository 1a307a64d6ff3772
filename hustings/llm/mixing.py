"""Mix data sources according to target weights.

Each source gets a token budget. Its documents are sampled in a deterministic pseudo-random order
until the budget is exhausted, starting a new epoch when the source runs out. Only ids and sizes are
sorted, using range partitioning, so a source can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm.documents import (
    IDENTITY_COLUMNS,
    join_packed,
    identity,
    alias_columns,
    hint_shuffle_hash,
    apply_text_udf,
    read_table,
    unpack_with_text,
)
from hustings.operators.joins import skew_join
from hustings.operators.ordering import with_row_number, with_exclusive_prefix_sum
from hustings.sources.workspace import materialize

WEIGHT_CYCLE = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2.0

_DOCUMENT_KEY = ["pool", *IDENTITY_COLUMNS]


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    numbered = with_row_number(sources, [F.col("source").asc_nulls_last()], "place")
    cycle_index = ((F.col("place") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", F.lit([float(w) for w in cycle])[cycle_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = TOTAL_SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` for each input row.

    ``size`` is the number of tokens, split on ASCII whitespace; null text has none. The total
    budget is ``total_share`` times the corpus token count, divided among sources by their
    ``weight`` in ``weights``. Each ``target`` is capped at ``max_epochs`` times the source size,
    and the excess is redistributed to the other sources. ``taken`` is the number of tokens a
    document contributes to the mix, including repeats. Per source it sums to the rounded target,
    because the document that exhausts the budget is truncated.

    Null is treated as a regular source. A source without a positive weight contributes nothing,
    and multiple weights for one source are summed. Duplicate rows all count and are sampled
    identically; if the budget runs out among them, it is missed by less than one token per row.
    """
    sizes = materialize(_sizes(docs))
    plan = _plan_distinct_documents(sizes, weights, total_share, max_epochs, seed).drop(
        "size"
    )
    joined = skew_join(
        sizes, hint_shuffle_hash(plan), _DOCUMENT_KEY, "inner", IDENTITY_COLUMNS
    )
    return joined.select("doc_id", "size", "source_size", "target", "taken")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = TOTAL_SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Build the mix from :func:`plan_mix`, with one row per sampled copy of a document.

    Copies keep their id. The copy that exhausts a source's budget is truncated after its last
    sampled token.
    """
    plan = _plan_distinct_documents(
        _sizes(docs), weights, total_share, max_epochs, seed
    )
    plan = materialize(plan.filter("taken > 0").select(*_DOCUMENT_KEY, "size", "taken"))
    remaining = F.explode(F.sequence("taken", F.lit(1), -F.col("size")))
    copies = join_packed(docs, hint_shuffle_hash(plan), _key(), "inner").withColumn(
        "remaining", remaining
    )
    needs_truncation = F.col("remaining") < F.col("size")
    # Only texts that need truncating are sent to the Python worker.
    truncated = F.arrow_udf(_truncate_to_words, "binary")(
        F.when(needs_truncation, F.col("row.text").cast("binary")), "remaining"
    )
    return unpack_with_text(copies, F.coalesce(truncated.cast("string"), "row.text"))


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plan a mix of 150% of the corpus tokens, with source weights cycling through 3, 1, 2."""
    docs = read_table(spark, input_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs))


def _key() -> dict[str, Column]:
    """Return the join key: the document identity plus ``pool``, a null-safe form of the source."""
    return {"pool": F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))} | identity()


def _sizes(docs: DataFrame) -> DataFrame:
    size = apply_text_udf(lambda text: len(text.split()), "long").alias("size")
    return docs.select("doc_id", *alias_columns(_key()), size)


def _plan_distinct_documents(
    sizes: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Return the sampling plan with one row per distinct document."""
    grouped = sizes.groupBy(*_DOCUMENT_KEY, "size")
    doc_sizes = materialize(
        grouped.agg(F.count("*").alias("n_rows"), F.sum("size").alias("tokens"))
    )

    source_weights = weights.groupBy(_key()["pool"].alias("pool")).agg(
        F.sum("weight").alias("weight")
    )
    sources = doc_sizes.groupBy("pool").agg(F.sum("tokens").alias("source_size"))
    sources = sources.join(source_weights, "pool", "left")
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )

    sort_key = F.struct(
        F.xxhash64(F.lit(seed), *IDENTITY_COLUMNS).alias("draw"), *IDENTITY_COLUMNS
    )
    doc_offsets = with_exclusive_prefix_sum(
        doc_sizes, ["pool"], sort_key, "tokens", "before"
    )
    targets = sources.withColumn(
        "target", _compute_target_tokens(sources, total_share, max_epochs)
    )
    plan = skew_join(doc_offsets, targets, ["pool"], "inner", IDENTITY_COLUMNS)
    budget = F.least(
        F.round("target"), F.floor(max_epochs * F.col("source_size"))
    ).cast("long")
    sampled_tokens_sql = """IF(source_size = 0, 0,
        size * (budget DIV source_size)
        + least(size, greatest(0, budget % source_size - before) DIV n_rows))"""
    return plan.withColumn("budget", budget).withColumn(
        "taken", F.expr(sampled_tokens_sql)
    )


def _compute_target_tokens(
    sources: DataFrame, total_share: float, max_epochs: float
) -> Column:
    """Compute each source's token target by water-filling.

    Increase the tokens per unit weight until the excess from capped sources is redistributed.
    """
    weight = F.col("weight")
    capacity = float(max_epochs) * F.col("source_size")
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight > capacity
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_tokens_per_weight = (
            (total_share * total_tokens - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else 0
        )
        if next_tokens_per_weight <= tokens_per_weight:
            return F.least(weight * tokens_per_weight, capacity)
        tokens_per_weight = next_tokens_per_weight


def _truncate_to_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
    def truncate(text: bytes, n_words: int) -> bytes:
        return text.removesuffix(text.split(None, n_words)[-1]).rstrip()

    pairs = zip(texts.to_pylist(), counts.to_pylist())
    return pa.array(
        [text and truncate(text, n_words) for text, n_words in pairs], pa.binary()
    )
