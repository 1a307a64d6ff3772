"""Archive storage: JSON Lines files partitioned by period and account bucket."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.frames import (
    run_concurrently,
    create_local_df,
    estimate_source_bytes,
    union_all,
)
from hustings.sources.commits import CommitLog
from hustings.sources.schemas import POST_RECORD_SCHEMA, to_ddl

# Each record has the 16 post fields plus its archive keys. ``posted_at`` preserves the sub-second
# precision that ``created_at`` cannot represent. ``run`` is the number of the collection run that
# ingested the post, or null for posts from the original files.
ARCHIVED_POST_SCHEMA = {
    "account": "bigint",
    "period": "string",
    "tweet_id": "bigint",
    **POST_RECORD_SCHEMA,
    "posted_at": "timestamp_ntz",
    "n_copies": "bigint",
    "run": "int",
}
# Bytes of compressed input per bucket, used to choose a layer's bucket count.
BYTES_PER_BUCKET = 1 << 30


def _hash_bucket(account: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(account.cast("bigint")), F.lit(buckets))


def _build_archive_file_name() -> Column:
    """Build an archive-style file name for the posts a run collected for an account and period."""
    return F.format_string("%d__run-%06d__%s.json", "account", "run", "period").alias(
        "file_name"
    )


class ArchiveStore:
    """Layered store of posts by account and period. Each run appends an immutable layer.

    Data is stored in the ``archive`` subfolder of a collection's output ``folder``.

    Each layer is partitioned by period and account hash bucket, and the bucket count grows with
    the layer's size. This bounds the unrelated data scanned when reading one account's archive,
    avoids a directory per account, and lets several tasks write a high-volume account.
    Reads scan every layer, so compact the archive once many have accumulated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._commits = CommitLog(spark, f"{folder}/archive")

    def exists(self) -> bool:
        return self._commits.exist()

    def version(self) -> int:
        """Return the current version, which increases with every committed layer."""
        return self._commits.version()

    def stamp(self) -> int | None:
        """Return the fingerprint of the original files used to build the latest side tables."""
        return self._layers()[0].get("stamp")

    def add(
        self,
        posts: DataFrame,
        opened: DataFrame,
        tables: Mapping[str, DataFrame],
        stamp: int,
    ) -> None:
        """Commit the collected ``posts`` as a new run, along with the side ``tables``.

        ``opened`` lists the accounts and periods to register an archive for, even if it is empty.
        """
        run = F.lit(self.version() + 1)
        targets = posts.select("account", "period").union(opened).distinct()
        files = self.collected_files().union(
            targets.withColumn("run", run).select(_build_archive_file_name())
        )
        posts_with_run = posts.withColumn("run", run)
        self._publish(self._layers(), posts_with_run, {**tables, "files": files}, stamp)

    def replace(
        self, posts: DataFrame, tables: Mapping[str, DataFrame], stamp: int
    ) -> None:
        """Replace all layers with a single layer of ``posts``, preserving their ``run`` values."""
        self._publish([], posts, {**tables, "files": self.collected_files()}, stamp)

    def collected_records(self) -> DataFrame:
        """Return the posts from collection runs as archive file records, with their ``run``."""
        position_cols = _build_archive_file_name(), F.col("tweet_id").alias("file_pos")
        return (
            self.copies()
            .filter("run IS NOT NULL")
            .select(*POST_RECORD_SCHEMA, *position_cols, "run")
        )

    def collected_files(self) -> DataFrame:
        """Return the ``file_name`` of every collected file, including empty ones."""
        if not self.exists():
            return create_local_df(self._spark, [], "file_name string")
        return self.table("files")

    def table(self, name: str) -> DataFrame:
        """Read a side table from the latest layer."""
        return self._spark.read.parquet(
            self._commits.path(self._layers()[0]["part"], name)
        )

    def copies(
        self, account: int | None = None, period: str | None = None
    ) -> DataFrame:
        """Read posts from all layers, optionally filtered by account or period.

        The ``age`` column is the layer index, where 0 is the latest layer.
        """
        schema = to_ddl(
            ARCHIVED_POST_SCHEMA | {"posted_at": "string", "bucket": "bigint"}
        )
        layer_dfs = [
            create_local_df(
                self._spark, [], to_ddl(ARCHIVED_POST_SCHEMA | {"age": "int"})
            )
        ]
        for age, layer in enumerate(self._layers()):
            df = self._spark.read.json(
                self._commits.path(layer["part"], "posts"), schema
            )
            if account is not None:
                in_bucket = F.col("bucket") == _hash_bucket(
                    F.lit(account), layer["buckets"]
                )
                df = df.filter(in_bucket & (F.col("account") == account))
            if period is not None:
                df = df.filter(F.col("period") == period)
            column_exprs = {
                "period": F.coalesce("period", F.lit("")),
                "posted_at": F.col("posted_at").cast("timestamp_ntz"),
                "age": F.lit(age),
            }
            layer_dfs.append(df.withColumns(column_exprs).drop("bucket"))
        return union_all(layer_dfs)

    def _layers(self) -> list[dict[str, Any]]:
        return self._commits.latest()["layers"] if self.exists() else []

    def _publish(
        self,
        kept: list[dict],
        posts: DataFrame,
        tables: Mapping[str, DataFrame],
        stamp: int,
    ) -> None:
        part = self._commits.new_part()
        num_buckets = estimate_source_bytes(posts) // BYTES_PER_BUCKET + 1
        output_df = posts.select(*ARCHIVED_POST_SCHEMA).withColumns(
            {
                "posted_at": F.col("posted_at").cast("string"),
                "bucket": _hash_bucket(F.col("account"), num_buckets),
            }
        )
        writer = (
            output_df.hint("rebalance", "period", "bucket")
            .sortWithinPartitions("period", "bucket", "account", "tweet_id")
            .write.partitionBy("period", "bucket")
            .option("ignoreNullFields", False)
        )
        run_concurrently(
            [partial(writer.json, self._commits.path(part, "posts"))]
            + [
                partial(table_df.write.parquet, self._commits.path(part, name))
                for name, table_df in tables.items()
            ]
        )
        self._commits.publish(
            layers=[{"part": part, "buckets": num_buckets, "stamp": stamp}, *kept]
        )


def find_archive_folder(spark: SparkSession, folder: str | None) -> str | None:
    """Return ``folder`` if it contains a collection's archive, otherwise None."""
    return folder if folder and ArchiveStore(spark, folder).exists() else None
