"""List the top-level files of a folder and read the ``.json`` files without parsing them.

An archive has one file per account and period. Spark's built-in readers keep every file name on
the driver, and skip files that are empty or start with ``_`` or ``.``. So when executors can open
the folder directly, they write its listing to a manifest and read the files it names. Spark's
readers are the fallback for file systems that only Hadoop supports.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hustings.operators.frames import create_local_df, union_all
from hustings.sources.folders import Location
from hustings.sources.json_arrays import SEPARATOR
from hustings.sources.workspace import new_temp_path, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_LOOKUP_OPTIONS = {"pathGlobFilter": "*.json", "recursiveFileLookup": True}

_TEXT_SCAN_COLUMNS = (
    "_metadata.file_size",
    "_metadata.file_block_start AS block",
    "value",
)
_FILE_ENTRY_SCHEMA = pa.schema(
    {"file_name": pa.string(), "file_size": pa.int64(), "modified": pa.int64()}
)
# Target size of an output batch, and the estimated cost of opening a file, both in bytes.
_PIECE_BYTES, _OPENING_BYTES = 4 << 20, 64 << 10

Batches = Iterator[pa.RecordBatch]


def open_files(
    folder: Location, names: Sequence[str] = ()
) -> ArrowFileReader | SparkFileReader:
    """Return a reader for all files in the folder, or only for a short list of ``names``."""
    uri = re.sub("^s3[an]:", "s3:", folder.uri())

    @F.arrow_udf("boolean")
    def can_open(_: pa.Array) -> pa.Array:
        try:
            filesystem, path = fs.FileSystem.from_uri(uri)
            return pa.array(
                [filesystem.get_file_info(path).type == fs.FileType.Directory]
            )
        except (OSError, pa.ArrowException):
            return pa.array([False])

    [is_accessible] = (
        folder.spark.range(0, 1, numPartitions=1).select(can_open("id")).first()
    )
    return (
        ArrowFileReader(folder, names, uri)
        if is_accessible
        else SparkFileReader(folder, names)
    )


@dataclass(frozen=True)
class ArrowFileReader:
    """Lists and reads files on the executors with Arrow. No names or contents reach the driver."""

    folder: Location
    names: Sequence[str]
    uri: str

    @cached_property
    def listing(self) -> DataFrame:
        """The file manifest, with columns ``file_name``, ``file_size`` and ``modified``."""
        single_task_df = self.folder.spark.range(0, 1, numPartitions=1)
        list_files = partial(_list_files, self.uri, list(self.names))
        return materialize(
            single_task_df.mapInArrow(list_files, from_arrow_schema(_FILE_ENTRY_SCHEMA))
        )

    @property
    def json_files(self) -> DataFrame:
        """Name, size and modification time of the ``.json`` files."""
        return self.listing.where(F.col("file_name").endswith(".json"))

    def bodies(self, size_limit: float) -> DataFrame:
        """Return ``file_name`` and ``body`` of each ``.json`` file up to ``size_limit`` bytes."""
        small_files = self.json_files.where(F.col("file_size") <= size_limit)
        contents = self._dealt(small_files, "file_size").mapInArrow(
            partial(_read_whole_files, self.uri), "file_name string, body binary"
        )
        return contents.withColumn("body", F.col("body").cast("string"))

    def lines(self, size_limit: int) -> DataFrame | None:
        """Read files over ``size_limit`` bytes, if any, for :func:`split_array_fragments`."""
        large_files = self.json_files.where(F.col("file_size") > size_limit)
        step = min(size_limit, _PIECE_BYTES)
        if large_files.isEmpty():
            return None
        offsets_expr = f"explode(sequence(0L, file_size - 1, {step}L)) AS block"
        blocks = large_files.selectExpr("file_name", "file_size", offsets_expr)
        schema = "file_name string, file_size bigint, block bigint, value binary"
        return self._dealt(blocks, step).mapInArrow(
            partial(_read_blocks, self.uri, step), schema
        )

    def _dealt(self, splits: DataFrame, split_bytes: str | int) -> DataFrame:
        [total_bytes] = splits.selectExpr(
            f"coalesce(sum({split_bytes} + {_OPENING_BYTES}), 0)"
        ).first()
        parallelism = min(
            self.folder.spark.sparkContext.defaultParallelism,
            total_bytes // _OPENING_BYTES,
        )
        return splits.repartition(
            max(
                1,
                parallelism,
                total_bytes // max(get_max_partition_bytes(self.folder), _PIECE_BYTES),
            )
        )


def _list_files(uri: str, names: list[str], _: Batches) -> Batches:
    filesystem, path = fs.FileSystem.from_uri(uri)
    if isinstance(filesystem, fs.LocalFileSystem) and not names:
        files = (entry for entry in os.scandir(path) if entry.is_file())
        entries = (
            (file.name, file.stat().st_size, file.stat().st_mtime_ns) for file in files
        )
    else:
        file_infos = filesystem.get_file_info(
            [f"{path}/{name}" for name in names] or fs.FileSelector(path)
        )
        entries = (
            (info.base_name, info.size, info.mtime_ns)
            for info in file_infos
            if info.is_file
        )
    # Skip the checksum files that Hadoop writes next to local files.
    entries = (entry for entry in entries if not re.fullmatch(r"\..*\.crc", entry[0]))
    while chunk := list(islice(entries, 10_000)):
        yield pa.record_batch(list(zip(*chunk)), _FILE_ENTRY_SCHEMA)


def _read_whole_files(uri: str, batches: Batches) -> Batches:
    filesystem, path = fs.FileSystem.from_uri(uri)
    buffer, buffered_bytes = [], 0
    for name in (name for batch in batches for name in batch["file_name"].to_pylist()):
        with filesystem.open_input_file(f"{path}/{name}") as file:
            buffer.append({"file_name": name, "body": file.read()})
        if (buffered_bytes := buffered_bytes + len(buffer[-1]["body"])) >= _PIECE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _read_blocks(uri: str, step: int, batches: Batches) -> Batches:
    """Yield each block with a ``value`` containing the lines that start within it."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    separator = SEPARATOR.encode()
    for block in (row for batch in batches for row in batch.to_pylist()):
        with filesystem.open_input_file(f"{path}/{block['file_name']}") as file:
            file.seek(max(block["block"] - 1, 0))
            data = (
                file.read(step) if block["block"] else separator + file.read(step - 1)
            )
            _, has_line, value = data.partition(separator)
            while has_line and (chunk := file.read(step // 16 + 1)):
                remainder, found_separator, _ = chunk.partition(separator)
                value += remainder
                if found_separator:
                    break
        if has_line:
            yield pa.RecordBatch.from_pylist([block | {"value": value}])


@dataclass(frozen=True)
class SparkFileReader:
    """Lists and reads files with Spark's readers, copying hidden files so they are not skipped."""

    folder: Location
    names: Sequence[str]

    @cached_property
    def listing(self) -> DataFrame:
        spark = self.folder.spark
        jvm = self.folder.spark._jvm
        known_files = create_local_df(
            spark, zip(self.names or self._hidden), "file_name string"
        )
        if self.names:
            return known_files
        input_files = spark.read.text(
            self.folder.path, recursiveFileLookup=True
        )._jdf.inputFiles()
        # Build the DataFrame in the JVM so that the file names never pass through Python.
        string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
        uri_seq = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(input_files)
        uris = DataFrame(
            spark._jsparkSession.createDataset(uri_seq, string_encoder).toDF(), spark
        )
        return materialize(
            filter_top_level_files(self.folder, uris, "value").union(known_files)
        )

    @property
    def json_files(self) -> DataFrame:
        return self._scan("binaryFile", "length", "modificationTime")

    def bodies(self, size_limit: float) -> DataFrame:
        small_files = self._scan("text", *_TEXT_SCAN_COLUMNS, wholetext=True).where(
            F.col("file_size") <= size_limit
        )
        listed_files = self.listing.where(F.col("file_name").endswith(".json"))
        empty_files = listed_files.join(
            self._scan("binaryFile"), "file_name", "left_anti"
        )
        return small_files.selectExpr("file_name", "value AS body").union(
            empty_files.selectExpr("*", "''")
        )

    def lines(self, size_limit: int) -> DataFrame | None:
        lines = self._scan("text", *_TEXT_SCAN_COLUMNS, lineSep=SEPARATOR).where(
            F.col("file_size") > size_limit
        )
        return None if lines.isEmpty() else lines

    @cached_property
    def _hidden(self) -> list[str]:
        names = self.names or self.folder.file_names("[._]*")
        return [name for name in names if name.startswith((".", "_"))]

    @cached_property
    def _copies(self) -> Location | None:
        """Temporary folder with copies of the hidden JSON files, each name prefixed with ``x``."""
        names = [name for name in self._hidden if name.endswith(".json")]
        temp_dir = Location(self.folder.spark, new_temp_path(self.folder.spark))
        for name in names:
            (self.folder / name).copy_to(temp_dir / f"x{name}")
        return temp_dir if names else None

    def _scan(self, file_format: str, *columns: str, **options: object) -> DataFrame:
        def read(location: Location, paths: list[str]) -> DataFrame:
            files = location.spark.read.load(
                paths, file_format, **JSON_LOOKUP_OPTIONS, **options
            )
            return filter_top_level_files(
                location, files, "_metadata.file_path", *columns
            )

        scans = []
        visible_files = [
            self.folder / name for name in self.names if name not in self._hidden
        ]
        if visible_files or not self.names:
            scans.append(
                read(
                    self.folder,
                    [
                        location.as_pattern()
                        for location in visible_files or [self.folder]
                    ],
                )
            )
        if self._copies:
            copies = read(self._copies, [self._copies.path])
            scans.append(copies.withColumn("file_name", F.expr("substr(file_name, 2)")))
        return union_all(scans)


def filter_top_level_files(
    folder: Location, files: DataFrame, uri: str, *extra_columns: str
) -> DataFrame:
    """Select ``file_name`` and ``extra_columns`` for the files that are not in a subfolder.

    File lookup is recursive because Spark would otherwise treat subfolders as partitions.
    """
    name = F.substring_index(uri, "/", -1)
    top_level_files = files.where(
        F.col(uri).endswith(F.concat(F.lit(f"{folder.uri_path()}/"), name))
    )
    decoded_name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return top_level_files.select(
        decoded_name.alias("file_name"), *map(F.expr, extra_columns)
    )


def get_max_partition_bytes(folder: Location) -> int:
    """Return the session's ``spark.sql.files.maxPartitionBytes`` setting."""
    return folder.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
