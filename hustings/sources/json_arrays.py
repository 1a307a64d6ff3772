"""Split a JSON array file that is too large for a single task into its elements.

Element boundaries depend on the preceding text only through two pieces of parser state: whether a
string is open, and the nesting depth. Each chunk computes its change to that state, prefix sums
over those changes give every chunk its initial state, and the chunks are then split in parallel.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.sources.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Line separator for reading files. It occurs frequently and is never part of an escape sequence.
SEPARATOR = "}"

_CHUNK_KEY = ["file_name", "block", "number"]
_DEPTH_DELTAS = np.zeros(256, np.int8)
_DEPTH_DELTAS[list(b"[{")], _DEPTH_DELTAS[list(b"]}")] = 1, -1


def split_array_fragments(lines: DataFrame) -> DataFrame:
    """Split each file into ``text`` fragments at its top-level commas and brackets.

    ``lines`` is a plain scan with ``file_name``, ``file_size``, ``block`` (the task's file split)
    and each line's ``value``. In the result, ``closer`` is the delimiter that ends the fragment, or
    null at the end of the file. ``file_pos`` starts at -1, which is the text before the array.
    """
    schema = "file_name string, file_size long, block long, number long, data binary, "
    schema += "quotes long, depth_if_outside long, depth_if_inside long"
    chunks = materialize(
        lines.withColumn("value", F.expr("binary(value)")).mapInArrow(
            _build_chunks, schema
        )
    )
    initial_states = (
        chunks.selectExpr("* EXCEPT (data)", "length(data) AS length")
        .withColumn("in_string", _exclusive_running_sum(F.col("quotes")) % 2 == 1)
        .select(
            *_CHUNK_KEY,
            "in_string",
            _exclusive_running_sum(
                F.expr("IF(in_string, depth_if_inside, depth_if_outside)")
            ).alias("depth"),
            # Cap at the file size: the separator appended to the last line may not be in the file.
            F.least(
                "length", F.col("file_size") - _exclusive_running_sum(F.col("length"))
            ).alias("length"),
        )
    )
    split_udf = F.arrow_udf(_split_chunks, "array<struct<text binary, closer string>>")
    fragments = split_udf(
        F.expr("substr(data, 1, int(length))"), "in_string", "depth"
    ).alias("fragments")
    chunks = chunks.join(initial_states, _CHUNK_KEY).select(*_CHUNK_KEY, fragments)
    chunks = materialize(chunks.withColumn("n_closed", F.size("fragments") - 1))

    chunk_offsets = chunks.select(
        *_CHUNK_KEY, (_exclusive_running_sum(F.col("n_closed")) - 1).alias("first")
    )
    parts = chunks.join(chunk_offsets, _CHUNK_KEY).select(
        "*", F.posexplode("fragments").alias("n", "part")
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("block", "number", "part.text"))
    )
    return parts.groupBy("file_name", F.expr("first + n AS file_pos")).agg(
        F.array_join(sorted_parts["text"].cast("array<string>"), "").alias("text"),
        F.max("part.closer").alias("closer"),
    )


def _exclusive_running_sum(value: Column) -> Column:
    return (
        F.sum(value).over(Window.partitionBy("file_name").orderBy("block", "number"))
        - value
    )


def _build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk_numbers = count()
    separator = SEPARATOR.encode()
    for batch in batches:
        blocks = pa.table(batch).group_by(
            ["file_name", "file_size", "block"], use_threads=False
        )
        for chunk in blocks.aggregate([("value", "list")]).to_pylist():
            data = separator.join([*chunk.pop("value_list"), b""])
            quote_counts, depth_deltas = _scan(data)
            chunk |= {
                "number": next(chunk_numbers),
                "data": data,
                "quotes": int(quote_counts[-1]),
            }
            chunk["depth_if_outside"] = int(depth_deltas[quote_counts % 2 == 0].sum())
            chunk["depth_if_inside"] = int(depth_deltas[quote_counts % 2 == 1].sum())
            yield pa.RecordBatch.from_pylist([chunk])


def _scan(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's running count of unescaped quotes and its depth delta outside a string."""
    masked_bytes = np.frombuffer(
        data.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8
    )
    return (
        np.cumsum(masked_bytes == ord('"'), dtype=np.int32),
        _DEPTH_DELTAS[masked_bytes],
    )


def _split_chunks(chunks: pa.Array, in_strings: pa.Array, depths: pa.Array) -> pa.Array:
    def split_chunk(data: bytes, in_string: bool, initial_depth: int) -> list[dict]:
        quote_counts, depth_deltas = _scan(data)
        is_outside_string = quote_counts % 2 == in_string
        depth = initial_depth + np.cumsum(depth_deltas * is_outside_string)
        is_comma = np.frombuffer(data, np.uint8) == ord(",")
        boundaries = ((depth == 1) & (is_comma | (depth_deltas > 0))) | (
            (depth == 0) & (depth_deltas < 0)
        )
        boundaries = np.flatnonzero(boundaries & is_outside_string).tolist()
        return [
            {
                "text": data[start + 1 : end],
                "closer": data[end : end + 1].decode() or None,
            }
            for start, end in zip([-1, *boundaries], [*boundaries, len(data)])
        ]

    fragments = map(
        split_chunk, chunks.to_pylist(), in_strings.to_pylist(), depths.to_pylist()
    )
    return pa.array(
        list(fragments),
        pa.list_(pa.struct({"text": pa.binary(), "closer": pa.string()})),
    )
