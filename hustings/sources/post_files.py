"""Batch and streaming readers for post files, each of which contains one JSON array of records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hustings.operators.joins import skew_join
from hustings.sources import raw_files
from hustings.sources.folders import Location
from hustings.sources.json_arrays import split_array_fragments
from hustings.sources.raw_files import (
    JSON_LOOKUP_OPTIONS,
    filter_top_level_files,
    get_max_partition_bytes,
)
from hustings.sources.schemas import Schema, to_ddl
from hustings.sources.workspace import temporary_steps, materialize

# By default Spark accepts single-quoted strings, NaN and Infinity, none of which is valid JSON.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class ParsedFiles:
    """One row per record, plus a row with a null ``file_pos`` for each empty or malformed file."""

    rows: DataFrame

    @classmethod
    def of(cls, files: DataFrame, schema: Schema) -> ParsedFiles:
        """Parse a DataFrame of files with ``file_name`` and ``body`` columns."""
        return _parse_elements(_elements(files), schema)

    def stored(self) -> ParsedFiles:
        """Return a materialized copy, so repeated reads do not parse the files again."""
        return ParsedFiles(materialize(self.rows))

    def records(self) -> DataFrame:
        """Return each array element's fields with its ``file_name`` and 0-based ``file_pos``."""
        return self.rows.filter("file_pos IS NOT NULL").drop("is_broken")

    def broken_files(self) -> DataFrame:
        """Return the ``file_name`` of each file that is not exactly one complete JSON array."""
        return self.rows.filter("is_broken").select("file_name")


@dataclass(frozen=True)
class PostFolder:
    """The top-level files of a folder, optionally restricted to a short list of ``names``."""

    folder: Location
    names: Sequence[str] = ()

    @property
    def listing(self) -> DataFrame:
        """The ``file_name`` of every file."""
        return self._files.listing.select("file_name")

    def stamp(self) -> int:
        """Fingerprint the names, sizes and modification times of the ``.json`` files."""
        return self._files.json_files.selectExpr("bit_xor(xxhash64(*))").first()[0] or 0

    def bodies(self) -> DataFrame:
        """Return the ``file_name`` and unparsed ``body`` of each ``.json`` file."""
        return self._files.bodies(inf)

    def parsed(self, schema: Schema) -> ParsedFiles:
        """Parse the ``.json`` files. Files larger than a scan partition are split across tasks."""
        max_bytes = get_max_partition_bytes(self.folder)
        elements = _elements(self._files.bodies(max_bytes))
        if (lines := self._files.lines(max_bytes)) is not None:
            elements = elements.unionByName(_extract_elements_from_lines(lines))
        return _parse_elements(elements, schema)

    @cached_property
    def _files(self) -> raw_files.ArrowFileReader | raw_files.SparkFileReader:
        return raw_files.open_files(self.folder, self.names)


class PostFileStream:
    """Streams a folder's ``.json`` files as they arrive, parsing them like :class:`PostFolder`.

    ``files`` is a stream of file names that includes the ``body`` of small files. Large files are
    not opened by the stream; they are passed by name to the reader that splits them across tasks.
    """

    def __init__(self, folder: Location, reader: DataStreamReader, schema: Schema):
        self._folder, self._schema = folder, schema
        self._hidden_seen: set[str] = set()
        stream_df = reader.load(
            folder.path, "binaryFile", _BINARY_FILE_SCHEMA, **JSON_LOOKUP_OPTIONS
        )
        is_large = F.col("length") > get_max_partition_bytes(folder)
        uri_col = "_metadata.file_path"
        small_files = filter_top_level_files(
            folder, stream_df.filter(~is_large), uri_col, "string(content) AS body"
        )
        self.files = small_files.union(
            filter_top_level_files(folder, stream_df.filter(is_large), uri_col, "NULL")
        )

    def deliver(self, sink: Callable[[DataFrame], None], files: DataFrame) -> None:
        """Pass the records in a micro-batch of ``files`` to ``sink``, which must be idempotent."""
        files = materialize(files)
        records = ParsedFiles.of(files.dropna(), self._schema).records()
        # Safe to collect: each of these files exceeds a partition in size, so there are few of them.
        if large_file_names := [
            row.file_name for row in files.filter("body IS NULL").collect()
        ]:
            records = records.union(self._records_of(large_file_names))
        sink(records)
        self.deliver_hidden(sink)

    def deliver_hidden(self, sink: Callable[[DataFrame], None]) -> None:
        """Pass the records of new hidden files to ``sink``.

        Spark file streams ignore files whose names start with ``_`` or ``.``.
        """
        if names := set(self._folder.file_names("[._]*.json")) - self._hidden_seen:
            with temporary_steps():
                sink(self._records_of(sorted(names)))
            self._hidden_seen |= names

    def _records_of(self, names: Sequence[str]) -> DataFrame:
        return PostFolder(self._folder, names).parsed(self._schema).records()


def split_json_arrays(files: DataFrame) -> DataFrame:
    """Return each ``file_name`` with ``elements``, the JSON text of each element in its array.

    ``elements`` is null unless the body is exactly one complete array. Spark's parser stops at
    the end of the array and ignores trailing text, so the body is wrapped in an outer array with
    its own hash appended as a sentinel. The sentinel is the second element only if the body is
    well formed.
    """
    sentinel = F.xxhash64("body").cast("string")
    wrapped_body = F.concat(F.lit("["), "body", F.lit(',["'), sentinel, F.lit('"]]'))
    parsed = F.from_json(wrapped_body, "array<array<string>>", STRICT_JSON_OPTIONS)
    parsed_df = files.select("file_name", sentinel.alias("seal"), parsed.alias("outer"))
    is_valid = (F.size("outer") == 2) & (F.get("outer", 1) == F.array("seal"))
    return parsed_df.select(
        "file_name", F.when(is_valid, F.get("outer", 0)).alias("elements")
    )


def _elements(files: DataFrame) -> DataFrame:
    # A non-outer explode would make Spark parse each body again to filter out empty arrays.
    arrays_df = split_json_arrays(files).withColumn("is_broken", F.isnull("elements"))
    exploded = F.posexplode_outer("elements").alias("file_pos", "text")
    return arrays_df.select("file_name", "is_broken", exploded)


def _extract_elements_from_lines(lines: DataFrame) -> DataFrame:
    """Extract elements like :func:`_elements`, from files read in parallel as ``lines``."""
    fragments = materialize(split_array_fragments(lines))
    file_pos = F.col("file_pos")
    delimiter = F.col("closer")
    is_blank = F.col("text").rlike(r"\A[ \t\r\n]*+\z")
    parsed_fragment = F.from_json(
        F.concat(F.lit("["), "text", F.lit("]")), "array<string>", STRICT_JSON_OPTIONS
    )
    is_valid_fragment = (
        F.when(file_pos < 0, is_blank & (delimiter == "["))
        .when(delimiter.isNull(), is_blank)
        .when(is_blank, (file_pos == 0) & (delimiter == "]"))
        .otherwise(delimiter.isin(",", "]") & (F.array_size(parsed_fragment) == 1))
    )
    is_valid_file = F.bool_and(is_valid_fragment.eqNullSafe(True)) & F.bool_or(
        delimiter.eqNullSafe("]")
    )
    files = materialize(
        fragments.groupBy("file_name").agg((~is_valid_file).alias("is_broken"))
    )
    elements = fragments.filter(~is_blank).drop("closer")
    valid_elements = skew_join(
        elements, files.filter("NOT is_broken"), ["file_name"], "inner", ["file_pos"]
    )
    return valid_elements.unionByName(files, allowMissingColumns=True)


def _parse_elements(elements: DataFrame, schema: Schema) -> ParsedFiles:
    """Parse each element separately, so a type mismatch does not affect other records."""
    parsed_df = elements.withColumn(
        "record", F.from_json("text", to_ddl(schema), STRICT_JSON_OPTIONS)
    )
    file_pos = F.col("file_pos").cast("bigint")
    return ParsedFiles(parsed_df.select("record.*", "file_name", file_pos, "is_broken"))
