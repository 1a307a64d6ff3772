from __future__ import annotations

import pytest

from hustings.cli import main
from hustings.commands import COMMANDS
from hustings.session import SETTINGS
from tests.support import settings


@pytest.fixture(autouse=True)
def keep_the_sessions_zone(spark):
    timezone_key = "spark.sql.session.timeZone"
    with settings(spark, {timezone_key: SETTINGS[timezone_key]}):
        yield


def test_every_command_prints_help(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([command.__name__, "--help"])
        assert command.__doc__.split()[0] in capsys.readouterr().out
