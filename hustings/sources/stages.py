"""Multi-stage jobs that resume after an interruption."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from hustings.sources.commits import CommitLog


def run_stages(
    spark: SparkSession,
    folder: str,
    stages: Mapping[str, Callable[[], object]],
    **version_getters: Callable[[], int],
) -> None:
    """Run the ``stages`` marked as pending in the log in ``folder``, or all of them if none are.

    A job can be interrupted after a stage finishes but before its progress is committed. A stage
    that is not idempotent therefore needs an entry in ``version_getters``: a function returning a
    number that changes when the stage's output is published.
    """
    progress_log = CommitLog(spark, folder)
    if not progress_log.exist() or not progress_log.latest()["pending"]:
        progress_log.publish(
            pending=list(stages),
            before={
                stage: get_version() for stage, get_version in version_getters.items()
            },
        )
    state = progress_log.latest()
    while state["pending"]:
        name = state["pending"].pop(0)
        if (
            name not in version_getters
            or version_getters[name]() == state["before"][name]
        ):
            stages[name]()
        progress_log.publish(**state)
