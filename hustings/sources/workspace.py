"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from hustings.session import defaults, is_local_mode
from hustings.sources.folders import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# In partitioned writes, each task keeps one file open per partition value instead of sorting.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# The folders written so far inside the innermost temporary_steps() block.
_temp_locations: ContextVar[list[Location] | None] = ContextVar(
    "temporary", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hustings-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for a job that was given no output folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path for files with the same lifetime as :func:`materialize` output."""
    return _allocate_temp_path(spark, _temp_locations.get())


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    result = rows.checkpoint()
    if (temp_locations := _temp_locations.get()) is not None:
        folder = result._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
        temp_locations.append(Location(rows.sparkSession, folder))
    return result


def checkpoint_with_aggregate(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, int]:
    """Like :func:`checkpoint_rows`, but also compute ``aggregate`` without an extra Spark job."""
    observation = Observation()
    return (
        checkpoint_rows(rows.observe(observation, aggregate.alias("total"))),
        observation.get["total"],
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint_rows`, but write to Parquet and read it back.

    Downstream steps get column pruning, and joins are planned with accurate size statistics, so a
    small result is broadcast before the large side is shuffled unnecessarily.
    """
    return _written(rows, _temp_locations.get())


def materialize_partitioned(rows: DataFrame, column: str) -> DataFrame:
    """Like :func:`materialize`, but partitioned by a low-cardinality ``column``.

    Filters on that column then benefit from partition pruning.
    """
    spark = rows.sparkSession
    folder = new_temp_path(spark)
    with defaults(spark, _CONCURRENT_WRITER_SETTINGS):
        rows.write.parquet(folder, partitionBy=column)
    return spark.read.schema(rows.schema).parquet(folder).select(rows.columns)


@contextmanager
def temporary_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete what :func:`materialize` and :func:`checkpoint_rows` wrote in the block.

    Yields a variant of :func:`materialize` for results that must outlive the block.
    """
    materialize_in_outer_scope = partial(_written, made=_temp_locations.get())
    folders = []
    token = _temp_locations.set(folders)
    try:
        yield materialize_in_outer_scope
    finally:
        _temp_locations.reset(token)
        for folder in folders:
            folder.remove()


def _allocate_temp_path(spark: SparkSession, made: list[Location] | None) -> str:
    folder = new_shared_path(spark, "step")
    if made is not None:
        made.append(Location(spark, folder))
    return folder


def _written(rows: DataFrame, made: list[Location] | None) -> DataFrame:
    spark = rows.sparkSession
    folder = _allocate_temp_path(spark, made)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
