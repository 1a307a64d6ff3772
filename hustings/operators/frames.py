"""Helpers for combining and reshaping DataFrames and running Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def run_concurrently(actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs do not leave the cluster idle."""
    inherit_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources of ``df`` from plan statistics, without a job."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_template: str, *id_cols: str
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_cols``, ``column_name`` and ``value``.

    ``value_template`` is a SQL expression that converts every column to a common type, with ``{}``
    as the placeholder for the column.
    """
    stack_args = ", ".join(
        f"'{name}', {value_template.format(f'`{name}`')}" for name in columns
    )
    return df.selectExpr(
        *id_cols, f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it is embedded in the plan and has a known size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
