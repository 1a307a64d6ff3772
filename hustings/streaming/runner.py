"""Run a streaming query that writes to a keyed table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hustings.session import SHUFFLE_PARTITIONS_KEY, defaults, get_fixed_partition_count
from hustings.sources import lookups
from hustings.sources.tables import KeyedTable
from hustings.sources.workspace import temporary_steps

# State grows with the number of posts seen, so keep it on disk in RocksDB rather than on the heap.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval for a file stream.

    Without an ``interval``, such as ``"5 minutes"``, the query processes all available files
    and then stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    trigger_config: Pace,
    write_batch: Callable[[DataFrame], None] | None = None,
) -> None:
    """Write ``stream_df`` to ``table``, resuming from the checkpoint in the table's directory.

    Each micro-batch of new or updated rows is upserted, or passed to ``write_batch`` if given.
    An incomplete batch is replayed on restart, so ``write_batch`` must be idempotent. Its
    intermediate results are cleaned up after each batch.
    """
    spark = stream_df.sparkSession
    write_batch = write_batch or table.upsert

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_steps():
            write_batch(batch_df)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{table.folder}/_progress")
        .trigger(**trigger)
    )
    with defaults(
        spark,
        _ROCKSDB_SETTINGS
        | lookups.LOOKUP_SETTINGS
        | {SHUFFLE_PARTITIONS_KEY: str(get_fixed_partition_count(spark))},
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        # No input files have arrived yet. Write an empty batch to create the table with its schema.
        write_batch(spark.createDataFrame([], stream_df.schema))
