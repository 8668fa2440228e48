"""Reference SQL definitions of the jobs' output under their default options.

Each is stored next to its job as `<name>.sql`, uses the DuckDB dialect and queries views named after the source tables.
They favour readability over scalability, and the tests validate the jobs against them. `{{name}}` includes another
file. They are not read by any job or shipped in the built package.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists for `name`."""
    return name in _files()


def load_sql_definition(name: str) -> str:
    """Load the SQL for `name` as one self-contained statement, expanding includes recursively."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        _files()[name].read_text("utf-8"),
    )
