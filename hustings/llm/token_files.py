"""Store a tokenized corpus in Parquet, laid out for selective reads during training.

The output directory contains two tables:

* ``documents``: ``doc_id``, ``shard``, ``offset``, ``n_tokens``, the ``token_ids`` array and any
  metadata, sorted by id. ``offset`` is the document's token offset within its shard.
* ``shards``: ``shard``, ``start`` and ``n_tokens``, which locate each shard in the global token
  stream. It is written last, so a directory without it is incomplete.

Separating the tables means tokens are written once and never shuffled. Sorted rows and page indexes
let predicate pushdown on ids or positions skip row groups and pages, and metadata-only queries do
not read the tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.llm.documents import (
    join_packed,
    broadcast,
    identity,
    read_table,
    slice_batches,
)
from hustings.llm.encoding import Encoder
from hustings.operators.frames import create_local_df
from hustings.session import defaults, get_fixed_partition_count
from hustings.sources.folders import Location
from hustings.sources.workspace import new_shared_path, materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

_TOKEN_FIELDS = "shard int, offset long, n_tokens long, token_ids array<int>"
_RESERVED_COLUMNS = {
    "doc_id",
    "text",
    "shard",
    "offset",
    "start",
    "n_tokens",
    "token_ids",
}
_SLICE_BYTES = 12 << 20
# Maximum number of rows with the same id before they are salted to spread them across tasks.
_COPY_BATCH_SIZE = 1_024
# A row holds thousands of ids, so Spark's default batches would use hundreds of megabytes per task.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "10m",
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding, row group and page size settings.

    ``encoding`` is either ``"dictionary"``, which bit-packs ids to the width required by the row
    group's vocabulary, or ``"delta"``, whose pages can be decoded without a dictionary.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding: {self.encoding}")
        is_dictionary = self.encoding == "dictionary"
        return {
            "parquet.enable.dictionary": is_dictionary,
            # With dictionary encoding disabled, Parquet v2 delta-encodes integers.
            "parquet.writer.version": "v1" if is_dictionary else "v2",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.size.statistics.enabled": False,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 64,
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a directory written by :func:`write_token_files`."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global offset), metadata, ``n_tokens`` and ``token_ids``."""
        return self._placed(self._read("documents"))

    def span(self, start: int, end: int) -> DataFrame:
        """Return the documents overlapping the token range ``[start, end)``, trimmed to it."""
        shards = self._read("shards").filter(
            f"start < {end} AND start + n_tokens > {start}"
        )
        first_shard, last_shard = shards.selectExpr(
            "min((shard, start))", "max((shard, start))"
        ).first()
        if first_shard is None or end <= start:
            return self.documents().limit(0)
        # Compare against literals so the filters are pushed down to Parquet statistics and indexes.
        docs = self._read("documents")
        shard = F.col("shard")
        offset = F.col("offset")
        leading_docs = docs.filter(
            (shard == first_shard.shard) & (offset <= start - first_shard.start)
        )
        start_filter = (shard > first_shard.shard) | (
            offset >= leading_docs.agg(F.max(offset)).first()[0]
        )
        end_filter = (shard < last_shard.shard) | (offset < end - last_shard.start)
        docs = docs.filter(
            shard.between(first_shard.shard, last_shard.shard)
            & start_filter
            & end_filter
        )

        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
        token_ids = F.slice(
            "token_ids",
            (slice_start - F.col("start") + 1).cast("int"),
            length.cast("int"),
        )
        trimmed_cols = {
            "start": slice_start,
            "n_tokens": length,
            "token_ids": token_ids,
        }
        return self._placed(docs).withColumns(trimmed_cols)

    def checksums(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for each document.

        The checksum is computed over the token ids encoded as little-endian uint32.
        """
        checksum = F.arrow_udf(_checksums, "long")("token_ids")
        docs = self._read("documents").withColumn("ids_crc32", checksum)
        with defaults(self.spark, _SMALL_BATCH_CONF):
            docs = materialize(
                docs.select("doc_id", "shard", "offset", "n_tokens", "ids_crc32")
            )
        return self._placed(docs)

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}")

    def _placed(self, docs: DataFrame) -> DataFrame:
        """Replace ``shard`` and ``offset`` with the global token offset ``start``."""
        joined = join_packed(
            docs, self._read("shards"), {"shard": F.col("shard")}, "inner"
        )
        other_cols = [
            name for name in docs.columns if name not in ("doc_id", "shard", "offset")
        ]
        start = (F.col("start") + F.col("row.offset")).alias("start")
        return joined.select(
            "row.doc_id",
            start,
            *(F.col("row")[name].alias(name) for name in other_cols),
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = EOS_TOKEN_ID,
    metadata: Sequence[str] = (),
    layout: TokenFileLayout = TokenFileLayout(),
    special_tokens_as_text: bool = False,
) -> TokenFiles:
    """Tokenize each text in full, append ``end_id``, and write the ids to a new ``folder``.

    ``tokenizer_path`` is the local path or URI of a ``tokenizers`` JSON file and defaults to
    ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``. The tokenizer adds no special tokens itself. Special
    token strings in a text are encoded as those tokens unless ``special_tokens_as_text`` is set.
    Other columns are written only if listed in ``metadata``.

    A null or empty text is encoded as just ``end_id``. All rows are written, including duplicates.
    Rows with the same id are ordered by text hash, and null ids sort last. Heavily duplicated rows
    are distributed across tasks like any other rows.
    """
    if conflicting_cols := _RESERVED_COLUMNS & {name.lower() for name in metadata}:
        raise ValueError(
            f"metadata cannot be named {', '.join(sorted(conflicting_cols))}"
        )
    spark = docs.sparkSession
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer_file = Location(
        spark, path if "://" in path else f"file://{os.path.abspath(path)}"
    )
    encoder = Encoder(tokenizer_file.read_text(), end_id, special_tokens_as_text)
    # Workers reuse a broadcast value across tasks, which also preserves the encoder's cache.
    broadcast_encoder = broadcast(spark, encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        shard, offset = TaskContext.get().partitionId(), 0
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            token_ids = broadcast_encoder.value.encode(batch["text"].fill_null(b""))
            offsets = offset + token_ids.offsets.to_numpy().astype(np.int64)
            offset = offsets[-1]
            passthrough = batch.drop_columns("text")
            token_cols = [
                np.full(len(token_ids), shard, np.int32),
                offsets[:-1],
                np.diff(offsets),
                token_ids,
            ]
            yield pa.record_batch([*passthrough.columns, *token_cols], schema.names)
        pa.default_memory_pool().release_unused()

    input_df = docs.select("doc_id", *metadata, F.col("text").cast("binary"))
    schema = StructType(
        [*input_df.drop("text").schema, *StructType.fromDDL(_TOKEN_FIELDS)]
    )
    encoded = _sort_by_identity(input_df).mapInArrow(encode_partition, schema)
    with defaults(spark, _SMALL_BATCH_CONF):
        encoded.write.options(**layout.writer_options()).parquet(f"{folder}/documents")
    broadcast_encoder.unpersist()
    _write_shard_index(spark, folder)
    return TokenFiles(spark, folder)


def tokenized_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token ids, then read back each one's offset, length and checksum."""
    docs = read_table(spark, input_dir, "documents")
    return write_token_files(
        docs, output_dir or new_shared_path(spark, "tokens")
    ).checksums()


def _sort_by_identity(df: DataFrame) -> DataFrame:
    """Sort rows by :func:`identity` into partitions of roughly equal size.

    Range partitioning never splits rows with equal sort keys. Rows with skewed ids are therefore
    counted by value and re-expanded with a sequence number per duplicate. Unlike a random salt,
    this is deterministic across task retries.
    """
    sort_keys = identity().values()
    id_col = identity()["id"]
    id_counts = df.groupBy(id_col.alias("id")).count()
    skewed_ids = materialize(id_counts.filter(F.col("count") > _COPY_BATCH_SIZE))
    if skewed_ids.isEmpty():
        return df.orderBy(*sort_keys)

    joined = join_packed(df, skewed_ids, {"id": id_col})
    row_counts = joined.filter("count IS NOT NULL").groupBy("row").count()
    batch_starts = F.explode(F.expr(f"sequence(0L, count - 1, {_COPY_BATCH_SIZE}L)"))
    batches = row_counts.withColumn("first", batch_starts).repartition(
        get_fixed_partition_count(df.sparkSession)
    )
    duplicates = batches.selectExpr(
        "row",
        f"explode(sequence(first, least(first + {_COPY_BATCH_SIZE}, count) - 1)) AS offset",
    )
    salted = (
        joined.filter("count IS NULL")
        .selectExpr("row", "0L AS offset")
        .union(duplicates)
    )
    return salted.select("row.*", "offset").orderBy(*sort_keys, "offset").drop("offset")


def _write_shard_index(spark: SparkSession, folder: str) -> None:
    """Write the ``shards`` table from the written files' token counts, one row per writer task."""
    shard_sizes = (
        spark.read.parquet(f"{folder}/documents").groupBy("shard").sum("n_tokens")
    )
    shards, start = [], 0
    for shard, n_tokens in sorted(shard_sizes.collect()):
        shards.append((shard, start, n_tokens))
        start += n_tokens
    index_df = create_local_df(spark, shards, "shard int, start long, n_tokens long")
    index_df.coalesce(1).write.parquet(f"{folder}/shards")


def _checksums(lists: pa.Array) -> pa.Array:
    token_ids = lists.values.to_numpy().astype("<u4")
    offsets = lists.offsets.to_pylist()
    return pa.array(
        [zlib.crc32(token_ids[start:end]) for start, end in zip(offsets, offsets[1:])],
        pa.int64(),
    )
