"""Reference SQL that defines each query's expected result, in the DuckDB dialect.

Each ``.sql`` file is stored next to its query's implementation. The statements favor clarity over
speed and read from views named after the inputs. The tests validate the Spark jobs against them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load ``<name>.sql``, inlining ``other.sql`` as a subquery at each ``{other}`` placeholder."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )


def has_statement(name: str) -> bool:
    return name in _files()
