"""Atomic commits for plain Spark output.

Overwriting a folder leaves partial output if the job fails. Instead, results are written to new
subfolders called parts (``v000001``, ``v000002``, ...), and a numbered JSON commit file then lists
the active parts. Readers use the latest commit, which never references the output of a failed
job.
"""

from __future__ import annotations

import bisect
import json
from itertools import chain, count
from typing import Any

from pyspark.sql import SparkSession

from hustings.sources.folders import Location


class CommitLog:
    """Commit log for one stored dataset. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark, folder)

    def new_part(self) -> str:
        """Return an unused folder name that sorts after all earlier parts."""
        version = f"v{self.version() + 1:06d}"
        candidates = chain(
            [version], (f"{version}-retry{attempt:03d}" for attempt in count(1))
        )
        return next(name for name in candidates if not (self._folder / name).exists())

    def path(self, *segments: str) -> str:
        return (self._folder / "/".join(segments)).path

    def exist(self) -> bool:
        return self._note(0).exists()

    def latest(self, versions_back: int = 0) -> dict[str, Any]:
        """Return the metadata of the latest commit, or of the one ``versions_back`` before it."""
        version = self.version() - versions_back
        if version <= 0:
            raise FileNotFoundError(
                f"nothing has been published in {self._folder.path}"
            )
        return json.loads(self._note(version - 1).read_text())

    def publish(self, **metadata: Any) -> None:
        self._note(self.version()).create_text(json.dumps(metadata))

    def version(self) -> int:
        """Return the number of commits.

        Commit numbers are contiguous, so an exponential search needs only a few existence checks.
        """
        upper_bound = 1
        while self._note(upper_bound).exists():
            upper_bound *= 2
        return bisect.bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda index: not self._note(index).exists(),
        )

    def _note(self, index: int) -> Location:
        return self._folder / f"_commits/{index:010d}.json"
