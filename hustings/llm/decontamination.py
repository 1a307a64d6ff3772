"""Detect training documents that contain benchmark items.

Spark builds a BM25 index of the items. Every passage of every document is a query against it, and
each candidate retrieved by block-max WAND is verified by the n-gram overlap of its question and
answer with the text around that passage. The corpus is scanned but never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from hustings.llm.documents import (
    IDENTITY_COLUMNS,
    join_packed,
    broadcast,
    identity,
    alias_columns,
    apply_text_udf,
    read_table,
    slice_batches,
    unpack,
)
from hustings.llm.passages import Passages, ngram_hashes, ngram_overlap, word_hashes
from hustings.llm.wand import InvertedIndex
from hustings.operators.frames import union_all
from hustings.operators.joins import skew_join
from hustings.operators.ordering import with_exclusive_prefix_sum
from hustings.sources.workspace import materialize

K1, B = 1.2, 0.75
# Score of a passage that contains every term of an index entry.
FULL_SCORE = 1 << 20

_MATCH_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "digest": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
    }
    | {"question_overlap": pa.float64(), "answer_overlap": pa.float64()}
)
_PIECES_TYPE = pa.list_(pa.struct({"terms": pa.list_(pa.int64()), "worth": pa.int64()}))
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for retrieving and verifying benchmark items.

    Items are indexed in entries of at most ``stride`` terms, where a term is an n-gram of
    ``term_words`` words. Passages are two strides long. An entry is retrieved if a passage reaches
    the fraction ``min_score`` of the entry's BM25 score against itself.

    The overlap of a question or answer is the fraction of its words covered by n-grams of
    ``run_words`` words that occur near the passage. An item matches if both overlaps reach
    ``min_overlap``. An answer alone is never enough, since many are common phrases. The same goes
    for the openings of many questions, so a question alone must have at least ``min_words`` words
    and match in full. For an item with no answer, a question overlap of ``min_overlap`` is enough,
    provided that it covers at least ``quote_words`` words.

    An item with fewer than ``min_words`` words in total matches only if its question and answer
    appear together verbatim. Items with fewer than ``min_item_words`` words would cause false
    positives and are skipped; :func:`find_skipped_items` lists them.

    A verbatim quote of ``quote_words`` consecutive words is a match regardless of overlap. No such
    quote is missed: items are also indexed in chunks of half a quote, every quote contains at least
    one complete chunk, and a complete chunk scores ``min_score``.

    To bound its size, the index is broadcast in shards of about ``shard_bytes`` of item text. The
    corpus is scanned once per shard.
    """

    stride: int = 32
    term_words: int = 2
    min_score: float = 0.3
    run_words: int = 3
    min_overlap: float = 0.7
    min_words: int = 8
    min_item_words: int = 4
    quote_words: int = 13
    shard_bytes: int = 16 << 20

    @property
    def threshold(self) -> int:
        return max(1, round(self.min_score * FULL_SCORE))

    def confirms(
        self,
        n_question_words: int,
        n_answer_words: int,
        question_overlap: float,
        answer_overlap: float,
    ) -> bool:
        """Return whether the overlaps confirm a match for an item with the given word counts."""
        if question_overlap == 1 and n_question_words >= self.min_words:
            return True
        if not n_answer_words:
            return (
                question_overlap >= self.min_overlap
                and question_overlap * n_question_words >= self.quote_words
            )
        return min(question_overlap, answer_overlap) >= self.min_overlap


def split_question_answer(benchmark_df: DataFrame) -> DataFrame:
    """Split each item's ``text``, returning ``item_id``, ``question`` and ``answer``.

    If the text has several lines or sentences, the last one is the answer.
    """
    text = F.regexp_replace("text", r"(?<!\s)\s++$", "")
    question = F.regexp_extract(text, r"(?s)^(.*(?:\n|[.?!:]\s))", 1)
    answer = F.substring(text, F.length(question) + 1, F.length(text))
    return benchmark_df.select(
        "item_id",
        F.when(question == "", text).otherwise(question).alias("question"),
        F.when(question != "", answer).alias("answer"),
    )


def with_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Add a ``contaminated`` flag and the matching ``item_ids`` to every row.

    ``items_df`` has an integer ``item_id``, a ``question`` and an ``answer``. The added ``score``,
    ``question_overlap`` and ``answer_overlap`` are the maxima over a document's matched items. They
    range from 0 to 1, and are 0 if nothing matches. Case, punctuation and whitespace are ignored.

    Null texts, questions and answers are treated as empty, and an empty text is never contaminated.
    An item with a null id sets the flag but is not listed. Duplicate rows get the same result.
    """
    metric_cols = ["score", "question_overlap", "answer_overlap"]
    matches_df = (
        _find_matches(docs_df, items_df, config)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.collect_set("item_id").alias("item_ids"),
            *(F.max(name).alias(name) for name in metric_cols),
        )
    )
    return unpack(
        join_packed(docs_df, matches_df, identity()),
        contaminated=F.col("item_ids").isNotNull(),
        item_ids=F.coalesce(F.sort_array("item_ids"), F.array().cast("array<long>")),
        **{name: F.coalesce(name, F.lit(0.0)) for name in metric_cols},
    )


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows that :func:`with_contamination` would flag, leaving the rest unchanged."""
    matches_df = _find_matches(docs_df, items_df, config).select(*IDENTITY_COLUMNS)
    return unpack(join_packed(docs_df, matches_df, identity(), "left_anti"))


def find_skipped_items(
    items_df: DataFrame, config: DecontaminationConfig = DecontaminationConfig()
) -> DataFrame:
    """Return the items that are too short to search for, with their word count in ``n_words``."""
    concatenated_df = items_df.withColumn(
        "n_words", F.concat_ws(" ", "question", "answer")
    )
    n_words = apply_text_udf(lambda text: len(word_hashes(text)), "long", "n_words")
    return concatenated_df.withColumn("n_words", n_words).where(
        F.col("n_words") < config.min_item_words
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which ones."""
    docs_df = read_table(spark, input_dir, "documents").select("doc_id", "text")
    items_df = split_question_answer(read_table(spark, input_dir, "benchmark"))
    return with_contamination(docs_df, items_df).drop("text")


def build_bm25_postings(
    items_df: DataFrame, config: DecontaminationConfig = DecontaminationConfig()
) -> DataFrame:
    """Build postings (``item``, ``piece``, ``term``, ``impact``) for items keyed by ``item``.

    ``piece`` numbers the index entries of an item. ``impact`` is the term's BM25 weight in that
    entry, normalized so that an entry's impacts sum to ``FULL_SCORE``, or to the threshold for a
    quote chunk. This lets one threshold work for items of any length and term rarity.
    """

    @F.arrow_udf(from_arrow_type(_PIECES_TYPE))
    def split_into_entries(questions: pa.Array, answers: pa.Array) -> pa.Array:
        qa_pairs = zip(questions.to_pylist(), answers.to_pylist())
        return pa.array([_pieces(*pair, config) for pair in qa_pairs], _PIECES_TYPE)

    qa_cols = (F.col(name).cast("binary") for name in ("question", "answer"))
    entries_df = items_df.select(
        "item", F.posexplode(split_into_entries(*qa_cols)).alias("piece", "content")
    )
    entries_df = materialize(entries_df.select("item", "piece", "content.*"))
    n_entries, mean_length = entries_df.selectExpr(
        "count(*)", "coalesce(avg(size(terms)), 1)"
    ).first()

    tf_df = (
        entries_df.selectExpr("*", "size(terms) AS length", "explode(terms) AS term")
        .groupBy("item", "piece", "worth", "length", "term")
        .agg(F.count("*").alias("tf"))
    )
    idf = F.log1p((n_entries - F.count("*") + 0.5) / (F.count("*") + 0.5))
    idf_df = tf_df.groupBy("term").agg(idf.alias("idf"))
    length_norm = K1 * (1 - B + B * F.col("length") / mean_length)
    weight = F.col("idf") * F.col("tf") * (K1 + 1) / (F.col("tf") + length_norm)
    normalized_weight = weight / F.sum(weight).over(Window.partitionBy("item", "piece"))
    return skew_join(tf_df, idf_df, ["term"], "inner", ["item", "piece"]).select(
        "item",
        "piece",
        "term",
        F.ceil(F.round(F.col("worth") * normalized_weight, 3)).alias("impact"),
    )


def _find_matches(
    docs_df: DataFrame, items_df: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return one row per document and matched item."""
    item_cols = ["item_id", "question", "answer"]
    items_df = items_df.select(
        F.col("item_id").cast("long"), "question", "answer"
    ).distinct()
    sized_df = items_df.withColumn(
        "size", F.octet_length(F.concat_ws(" ", "question", "answer")) + 1
    )
    # Key each item by its cumulative byte offset, so that a key range is a shard of bounded size.
    items_df = materialize(
        with_exclusive_prefix_sum(sized_df, [], F.struct(*item_cols), "size", "item")
    )
    postings_df = materialize(build_bm25_postings(items_df, config))
    texts_df = docs_df.select(*alias_columns(identity()), F.col("text").cast("binary"))

    match_dfs = []
    for start in range(
        0, (items_df.agg(F.max("item")).first()[0] or 0) + 1, config.shard_bytes
    ):
        in_shard = F.col("item").between(start, start + config.shard_bytes - 1)
        shard = _IndexShard(
            items_df.where(in_shard).toArrow(),
            postings_df.where(in_shard).toArrow(),
            config,
        )
        broadcast_shard = broadcast(docs_df.sparkSession, shard)
        match_dfs.append(
            materialize(
                texts_df.mapInArrow(
                    partial(_scan, broadcast_shard), from_arrow_schema(_MATCH_SCHEMA)
                )
            )
        )
        broadcast_shard.unpersist()
    return union_all(match_dfs)


def _scan(
    shard: Broadcast[_IndexShard], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        if matches := shard.value.matches(batch["text"].to_pylist()):
            row_indices, *match_columns = zip(*matches)
            yield pa.record_batch(
                [
                    *batch.select(IDENTITY_COLUMNS).take(list(row_indices)),
                    *match_columns,
                ],
                _MATCH_SCHEMA,
            )


class _IndexShard:
    """A subset of the benchmark items and their inverted index."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, config: DecontaminationConfig
    ):
        self._search = config
        self._items = {
            row["item"]: (
                row["item_id"],
                _hash_words(row["question"]),
                _hash_words(row["answer"]),
            )
            for row in items.to_pylist()
        }
        item_keys, piece_indices, terms, impacts = (
            column.to_numpy() for column in postings.columns
        )
        # Item keys are byte offsets and items have more bytes than entries, so the sum is unique.
        _, first_indices, entry_ids = np.unique(
            item_keys + piece_indices, return_index=True, return_inverse=True
        )
        self._item_of_entry = item_keys[first_indices]
        self._index = InvertedIndex(terms, entry_ids, impacts)
        # Exact-match lookup for short items: word count -> hash of all the words -> item keys.
        self._short: dict[int, dict[int, list[int]]] = defaultdict(dict)
        for item_key, (_, *parts) in self._items.items():
            if (
                config.min_item_words
                <= (n_words := sum(map(len, parts)))
                < config.min_words
            ):
                [item_hash] = ngram_hashes(np.concatenate(parts), n_words).tolist()
                self._short[n_words].setdefault(item_hash, []).append(item_key)

    def matches(self, texts: list[bytes | None]) -> list[tuple]:
        """Return the text index, ``item_id``, and maximum score and overlaps per text and item."""
        config = self._search
        passages = Passages([word_hashes(text) for text in texts], config.stride)
        term_ids = self._index.numbers(passages.grams(config.term_words))
        positions, query_ids = passages.holding(
            np.flatnonzero(term_ids >= 0), config.term_words
        )
        hits = self._index.search(query_ids, term_ids[positions], config.threshold)

        # A passage may retrieve several entries of an item. Deduplicate to verify each pair once.
        item_keys = self._item_of_entry[hits.entry]
        scores = np.minimum(hits.score / FULL_SCORE, 1)
        candidates = dict(
            sorted(zip(zip(*passages.locate(hits.query), item_keys), scores))
        )
        best_metrics: dict[tuple[int, int], np.ndarray] = {}
        for (text_idx, start, item_key), score in candidates.items():
            if overlaps := self._verify(item_key, passages.texts[text_idx], start):
                best_metrics[text_idx, item_key] = np.maximum(
                    best_metrics.get((text_idx, item_key), 0), (score, *overlaps)
                )
        for text_idx, item_key in self._short_items_in(passages):
            best_metrics[text_idx, item_key] = np.array(
                [1.0, *(len(part) > 0 for part in self._items[item_key][1:])]
            )
        return [
            (text_idx, self._items[item_key][0], *metrics)
            for (text_idx, item_key), metrics in best_metrics.items()
        ]

    def _short_items_in(self, passages: Passages) -> Iterator[tuple[int, int]]:
        """Yield the text index and item key for each short item that a text contains verbatim."""
        for n_words, items_by_hash in self._short.items():
            ngrams = passages.grams(n_words)
            positions, passage_ids = passages.holding(
                np.flatnonzero(np.isin(ngrams, list(items_by_hash))), n_words
            )
            for text_idx, item_hash in set(
                zip(passages.locate(passage_ids)[0], ngrams[positions].tolist())
            ):
                yield from (
                    (text_idx, item_key) for item_key in items_by_hash[item_hash]
                )

    def _verify(
        self, item_key: int, words: np.ndarray, start: int
    ) -> tuple[float, ...] | None:
        config = self._search
        parts = self._items[item_key][1:]
        margin = sum(map(len, parts))
        context = words[max(0, start - margin) : start + 2 * config.stride + margin]
        overlaps = tuple(
            ngram_overlap(part, context, config.run_words) for part in parts
        )
        quote_hashes = (
            ngram_hashes(text, config.quote_words)
            for text in (np.concatenate(parts), context)
        )
        is_confirmed = (
            config.confirms(*map(len, parts), *overlaps) or np.isin(*quote_hashes).any()
        )
        return overlaps if is_confirmed else None


def _hash_words(text: str | None) -> np.ndarray:
    return word_hashes(text and text.encode())


def _pieces(
    question: bytes | None, answer: bytes | None, config: DecontaminationConfig
) -> list[tuple]:
    """Split an item into index entries, each a pair of its terms and its maximum score.

    A question or answer with at least ``min_words`` words gets its own entries, so that the two
    need not be adjacent in a document.
    """
    parts = [word_hashes(question), word_hashes(answer)]
    all_words = np.concatenate(parts)
    if max(map(len, parts)) < config.min_words:
        parts = [all_words]
    terms_by_part = [
        ngram_hashes(part, config.term_words)
        for part in parts
        if len(part) >= config.min_words
    ]
    splits = (
        np.array_split(terms, -(-len(terms) // config.stride))
        for terms in terms_by_part
        if len(terms)
    )
    entries = [(segment, FULL_SCORE) for segments in splits for segment in segments]
    return entries + [
        (chunk, config.threshold) for chunk in _chunk_terms(all_words, config)
    ]


def _chunk_terms(words: np.ndarray, config: DecontaminationConfig) -> list[np.ndarray]:
    """Split the terms into chunks short enough that every quote of ``words`` contains a full one."""
    if len(words) < config.quote_words:
        return []
    terms = ngram_hashes(words, config.term_words)
    chunk_size = min(
        config.stride, max(config.quote_words - config.term_words, 0) // 2 + 1
    )
    return [
        terms[start : start + chunk_size]
        for start in range(0, len(terms) - chunk_size + 1, chunk_size)
    ]
