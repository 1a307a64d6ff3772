from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hustings.session import build_session
from hustings.sources.folders import Location
from hustings.sources.workspace import CHECKPOINT_DIR_KEY
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session in a time zone with daylight saving time, which must not affect results."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if session.conf.get(CHECKPOINT_DIR_KEY, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(params=["by tasks", "by scans"])
def either_reader(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Test the default raw file reader and the fallback for file systems only Spark can read."""
    if request.param == "by scans":
        monkeypatch.setattr(Location, "uri", lambda _: "unknown://nowhere")


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so query plans match those at production scale."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
