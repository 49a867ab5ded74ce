"""Reference SQL that defines the expected query results.

Each query with an exact result has a DuckDB statement in its package's ``sql`` directory.
The statements favour readability over performance, and the tests validate the Spark code against them.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def expand_sql(template: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a parenthesized subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])})", template)


def has_sql(name: str) -> bool:
    """Return whether a reference SQL statement exists for ``name``."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the named statement with its includes expanded. It queries views named after the input tables."""
    return expand_sql(_SQL_FILES[name].read_text(encoding="utf-8"))
