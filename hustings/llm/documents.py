"""Shared operator helpers for reading tables, keying and joining documents, and text UDFs."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, NumericType, StringType

from hustings.operators.joins import skew_join

T = TypeVar("T")

# Sentinel for null ids, so that they sort last and can be used as join keys.
NULL_ID = (1 << 63) - 1
IDENTITY_COLUMNS = ("id", "digest")


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{table_name}.parquet")


def identity() -> dict[str, Column]:
    """Return the non-null ``id`` and ``digest`` expressions that uniquely identify a document."""
    return {
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)),
        "digest": F.xxhash64("text"),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def join_packed(
    df: DataFrame,
    results_df: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Join ``results_df`` to ``df``, packing the columns of ``df`` into the struct ``row``.

    ``join_keys`` maps each key column of ``results_df`` to an expression over ``df``. Packing keeps
    the caller's columns from colliding with any others, whatever their names and types. They are
    packed only after the join, so that columns dropped later are pruned before the shuffle.
    """
    fields = {f"_{i}": field for i, field in enumerate(df.schema)}
    keyed_df = df.select("*", *join_keys.values()).toDF(*fields, *join_keys)
    # Not every type is hashable, so salt only on the string and numeric columns.
    salt_cols = (
        name
        for name, field in fields.items()
        if isinstance(field.dataType, StringType | NumericType)
    )
    joined_df = skew_join(
        keyed_df, results_df, list(join_keys), how, [*join_keys, *salt_cols]
    )
    row = F.struct(*(F.col(name).alias(field.name) for name, field in fields.items()))
    return joined_df.withColumn("row", row).drop(*fields)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a table with rows for a sizable fraction of the documents.

    Such a table grows with the corpus, so it must not be broadcast. It is still much smaller than
    the corpus, so each task can build a hash table of its partition and avoid sorting the texts.
    """
    return df.hint("shuffle_hash")


def unpack(packed_df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the struct ``row`` into top-level columns, replacing or appending ``columns``."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return packed_df.select(row.alias("row")).select("row.*")


def unpack_with_text(
    packed_df: DataFrame, text: Column, **columns: Column
) -> DataFrame:
    """Like :func:`unpack`, but also replace ``text`` and recompute ``n_chars`` if present."""
    if "n_chars" in packed_df.schema["row"].dataType.names:
        columns["n_chars"] = F.length(text).cast("long")
    return unpack(packed_df, text=text, **columns)


def apply_text_udf(
    func: Callable[[bytes], object], return_type: str, column: str = "text"
) -> Column:
    """Apply ``func`` to each text's UTF-8 bytes, returning a column of SQL type ``return_type``."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        # Work in small chunks: as Python objects, the results can be far larger than the texts.
        chunks = (
            texts[start : start + 256].to_pylist()
            for start in range(0, len(texts) + 1, 256)
        )
        results = ([func(text or b"") for text in chunk] for chunk in chunks)
        return pa.concat_arrays(pa.array(chunk, arrow_type) for chunk in results)

    # Mark the UDF nondeterministic so that Spark does not copy it into filters and run it twice.
    return F.arrow_udf(apply, spark_type).asNondeterministic()(
        F.col(column).cast("binary")
    )


def broadcast(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices with about ``target_bytes`` in ``column`` to bound memory."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // target_bytes, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
