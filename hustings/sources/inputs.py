"""Locate and load the datasets in a job's input folder."""

from __future__ import annotations

from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from hustings.sources.archive import ArchiveStore
from hustings.sources.delimited import read_list
from hustings.sources.folders import Location
from hustings.sources.post_files import ParsedFiles, PostFileStream, PostFolder
from hustings.sources.schemas import (
    INPUT_SCHEMAS,
    POST_RECORD_SCHEMA,
    SCORED_RECORD_SCHEMA,
    to_ddl,
)

# Inputs that can be read from a folder of JSON files.
_JSON_INPUTS = ("posts", "archive_files", "legacy_files")


class Inputs:
    """Loads each input by name with its declared schema, e.g. ``inputs["candidats"]``.

    An input resolves to ``NAME.parquet``, falling back to a ``;``-delimited ``NAME.csv``. The
    archive (``posts``, ``archive_files``) and ``legacy_files`` can also be JSON array files, in
    the ``posts`` or ``legacy_files`` subfolder or else in the input folder itself. ``paths``
    overrides the location of individual inputs.

    The archive includes the posts that collection runs have written to ``collection_dir``, which
    defaults to the input folder. In that case its records have a ``run`` column with the
    collection run number, or null for original records.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        collection_dir: str | None = None,
        **paths: str | None,
    ):
        if unknown := paths.keys() - INPUT_SCHEMAS.keys():
            raise ValueError(f"unknown inputs: {', '.join(sorted(unknown))}")
        self.spark = spark
        self.archive = ArchiveStore(spark, collection_dir or folder)
        self._folder = Location(spark, folder)
        self._paths = {name: path.rstrip("/") for name, path in paths.items() if path}
        self._opened: dict[str, DataFrame] = {}
        self._json_folder = cache(PostFolder)
        # Candidate landing directories for fetched pages, most likely first.
        fetched_posts_parent = self._paths.get("fetched_posts", "").rpartition("/")[0]
        self.landing_dirs = [
            path for path in (fetched_posts_parent, collection_dir, folder) if path
        ]

    def __getitem__(self, name: str) -> DataFrame:
        df = self.original(name)
        if name == "posts" and self.archive.exists():
            return df.unionByName(
                self.archive.collected_records(), allowMissingColumns=True
            )
        if name == "archive_files" and self.archive.exists():
            return df.unionByName(
                self.archive.collected_files(), allowMissingColumns=True
            )
        return df

    def original(self, name: str) -> DataFrame:
        """Return an input without the data added by collection runs."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read posts or pages as a stream that picks up new Parquet files as they arrive."""
        location = self._locate(name)
        reader = self._stream_reader(files_per_batch)
        path = location.path
        if location.is_file():
            # File streams require a directory or a glob, so use a glob that matches only this file.
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(path)

    def post_feed(self, files_per_batch: int | None = None) -> PostFileStream | None:
        """Return a stream of the archive's JSON files, or None if the archive is a table."""
        post_folder = self.json_folder("posts")
        return post_folder and PostFileStream(
            post_folder.folder, self._stream_reader(files_per_batch), POST_RECORD_SCHEMA
        )

    def json_folder(self, name: str) -> PostFolder | None:
        """Return an input's folder of JSON files, or None if the input is a table."""
        location = self._locate(name)
        return self._json_folder(location) if _is_json_folder(name, location) else None

    def parsed_legacy_files(self) -> ParsedFiles:
        """Parse the legacy post files. When read from a folder, large files are split across tasks."""
        if folder := self.json_folder("legacy_files"):
            return folder.parsed(SCORED_RECORD_SCHEMA)
        return ParsedFiles.of(self["legacy_files"], SCORED_RECORD_SCHEMA)

    def broken_post_files(self) -> DataFrame | None:
        """Return the archive's malformed JSON files, which produced no ``posts`` rows.

        Returns None if the archive is an already parsed table.
        """
        return self._post_files.broken_files() if self.json_folder("posts") else None

    @cached_property
    def posts_stamp(self) -> int:
        """Fingerprint of the original archive files, computed without opening them.

        Changes when a file is added, removed or rewritten.
        """
        return (self.json_folder("posts") or self._locate("posts")).stamp()

    @cached_property
    def _post_files(self) -> ParsedFiles:
        return self.json_folder("posts").parsed(POST_RECORD_SCHEMA).stored()

    def _stream_reader(self, files_per_batch: int | None) -> DataStreamReader:
        reader = self.spark.readStream
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        )

    def _locate(self, name: str) -> Location:
        if name in self._paths:
            return Location(self.spark, self._paths[name])
        if name == "archive_files" and _is_json_folder(
            "posts", posts_location := self._locate("posts")
        ):
            return posts_location
        for candidate in (f"{name}.parquet", f"{name}.csv", name):
            if (self._folder / candidate).exists():
                return self._folder / candidate
        supports_json = name in ("posts", "legacy_files")
        if supports_json and self._folder.has_name_ending(".json"):
            return self._folder
        alternative = "a .json file" if supports_json else f"{name}.csv"
        raise FileNotFoundError(
            f"{self._folder.path} holds neither {name}.parquet nor {alternative}"
        )

    def _open(self, name: str) -> DataFrame:
        location = self._locate(name)
        if location.path.endswith(".csv"):
            return read_list(self.spark, location.path, INPUT_SCHEMAS[name])
        if not _is_json_folder(name, location):
            return self.spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
                location.path
            )
        if name == "archive_files":
            return self._json_folder(location).listing
        if name == "legacy_files":
            return self._json_folder(location).bodies()
        return self._post_files.records()


def _is_json_folder(name: str, location: Location) -> bool:
    return name in _JSON_INPUTS and not location.path.endswith((".parquet", ".csv"))
