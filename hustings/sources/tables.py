"""Parquet tables with atomic commits, so an interrupted job never leaves them partially written."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.operators.copies import keep_last
from hustings.operators.frames import run_concurrently, estimate_source_bytes, union_all
from hustings.sources.commits import CommitLog
from hustings.sources.folders import Location
from hustings.sources.lookups import READ_OPTIONS, WRITE_OPTIONS, build_pushdown_filter

# Compact the delta parts once a table has this many parts.
MAX_PARTS = 16
# Compaction rewrites the whole table only if the deltas reach this fraction of the base size.
REWRITE_SHARE = 0.25
# Up to this size, a full scan is faster than collecting the keys for a pushdown filter.
SMALL_TABLE_BYTES = 1 << 20
# The partition column of date-partitioned tables.
YEAR_COLUMN = "year"


class KeyedTable:
    """A table with one row per non-null key, whose upserts write only the changed rows.

    Rows are sorted by ``sorted_by``, so lookups on that column can skip most of the data. It must
    be the first key column (the default) or another column whose value never changes for a key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        sorted_by: str | None = None,
    ):
        self.folder = folder
        self._spark = spark
        self._commits = CommitLog(spark, folder)
        self._key = list(key)
        self._order = list(dict.fromkeys([sorted_by or key[0], *key]))

    def exists(self) -> bool:
        return self._commits.exist()

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._merged(self._parts())

    def around(self, rows: DataFrame) -> DataFrame:
        """Return a superset of the stored rows whose ``sorted_by`` value appears in ``rows``."""
        parts = self._parts()
        if estimate_source_bytes(union_all(parts)) <= SMALL_TABLE_BYTES:
            return self._merged(parts)
        pushdown_filter = build_pushdown_filter(rows.select(self._order[0]))
        return self._merged([part.filter(pushdown_filter) for part in parts])

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``rows``."""
        return self.around(rows).join(rows.select(self._key), self._key, "left_semi")

    def replace(self, rows: DataFrame) -> None:
        self._publish([], rows.repartitionByRange(*self._order))

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing stored rows with the same key. Input keys must be unique."""
        parts = self._commits.latest()["parts"] if self.exists() else []
        self._publish(parts, rows)
        if len(parts) + 1 >= MAX_PARTS:
            self._fold(parts[0])

    def insert_absent(self, rows: DataFrame) -> None:
        """Insert the ``rows`` whose key is not stored yet. Input keys must be unique."""
        if self.exists():
            rows = rows.join(self.matching(rows), self._key, "left_anti").select(
                rows.columns
            )
        self.upsert(rows)

    def _publish(self, retained_parts: list[str], rows: DataFrame) -> None:
        if retained_parts:
            stored_schema = StructType.fromJson(self._commits.latest()["schema"])
            rows = rows.select(stored_schema.names).to(stored_schema)
        part = self._commits.new_part()
        writer = rows.sortWithinPartitions(self._order).write.options(**WRITE_OPTIONS)
        writer.parquet(self._commits.path(part))
        schema = rows.schema.toNullable().jsonValue()
        self._commits.publish(parts=[*retained_parts, part], schema=schema)

    def _parts(self) -> list[DataFrame]:
        commit = self._commits.latest()
        reader = self._spark.read.schema(StructType.fromJson(commit["schema"]))
        reader = reader.options(**READ_OPTIONS)
        return [reader.parquet(self._commits.path(part)) for part in commit["parts"]]

    def _merged(self, parts: list[DataFrame]) -> DataFrame:
        base, *changes = parts
        if not changes:
            return base
        unchanged = base.join(union_all(changes), self._key, "left_anti")
        return unchanged.unionByName(self._newest(changes)).select(base.columns)

    def _newest(self, changes: list[DataFrame]) -> DataFrame:
        if len(changes) == 1:
            return changes[0]
        indexed_parts = (
            part.withColumn("_part", F.lit(i)) for i, part in enumerate(changes)
        )
        return keep_last(
            union_all(indexed_parts), self._key, ["_part"], changes[0].columns
        )

    def _fold(self, base_part: str) -> None:
        base, *changes = self._parts()
        if estimate_source_bytes(
            union_all(changes)
        ) >= REWRITE_SHARE * estimate_source_bytes(base):
            self.replace(self.read())
        else:
            self._publish(
                [base_part], self._newest(changes).repartitionByRange(*self._order)
            )


class TableSet:
    """A group of related tables or reports that are committed together atomically.

    ``dated`` maps table names to a date column. Those tables get its year as ``YEAR_COLUMN`` and
    are partitioned by it, so that filters on the year benefit from partition pruning.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dated: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._commits = CommitLog(spark, folder)
        self._dated = dict(dated or {})
        self._written: dict[str, Location] = {}

    def exists(self) -> bool:
        return self._commits.exist()

    def version(self) -> int:
        return self._commits.version()

    def read(self, age: int = 0) -> dict[str, DataFrame]:
        """Return all tables by name, as of ``age`` commits before the latest."""
        tables = self._commits.latest(age)["tables"]
        return {name: self._read(name, **table) for name, table in tables.items()}

    def appended(self, name: str) -> DataFrame:
        """Return the rows that :meth:`change` has appended since the table's last full write."""
        table = self._commits.latest()["tables"][name]
        if appended_parts := table["parts"][:-1]:
            return self._read(name, appended_parts, table["schema"])
        return self._read(name, **table).limit(0)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace all stored tables with ``tables``."""
        self._commits.publish(tables=self._write(tables))

    def change(
        self, appended: Mapping[str, DataFrame], replaced: Mapping[str, DataFrame]
    ) -> None:
        """Append to some tables and replace others in one commit, without rewriting the rest."""
        stored = self._commits.latest()["tables"]
        changed = self._write({**appended, **replaced})
        for name in appended.keys() & stored.keys():
            changed[name]["parts"] += stored[name]["parts"]
        self._commits.publish(tables=stored | changed)

    def retire(self, keep: int) -> list[str]:
        """Expire the part folders referenced only by commits older than the latest ``keep``.

        Folders written by this instance are deleted. Returns the paths of the others.
        """
        snapshots = (
            self._commits.latest(age)["tables"].values()
            for age in range(self.version())
        )
        parts_by_commit = [
            {part for table in tables for part in table["parts"]}
            for tables in snapshots
        ]
        expired_parts = (
            set().union(*parts_by_commit[keep:]).difference(*parts_by_commit[:keep])
        )
        for part in expired_parts & self._written.keys():
            self._written.pop(part).remove()
        paths = map(self._commits.path, sorted(expired_parts))
        return [path for path in paths if Location(self._spark, path).exists()]

    def _read(self, name: str, parts: list[str], schema: dict) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(schema))
        return union_all(
            reader.parquet(self._commits.path(part, name)) for part in parts
        )

    def _write(self, tables: Mapping[str, DataFrame]) -> dict[str, dict]:
        part = self._commits.new_part()
        self._written[part] = Location(self._spark, self._commits.path(part))

        def write_table(name: str, rows: DataFrame) -> dict:
            partition_columns = [YEAR_COLUMN] if name in self._dated else None
            if partition_columns:
                rows = rows.withColumn(YEAR_COLUMN, F.year(self._dated[name]))
            rows.write.parquet(
                self._commits.path(part, name), partitionBy=partition_columns
            )
            return {"parts": [part], "schema": rows.schema.jsonValue()}

        return dict(
            zip(
                tables,
                run_concurrently(
                    partial(write_table, *table) for table in tables.items()
                ),
            )
        )
