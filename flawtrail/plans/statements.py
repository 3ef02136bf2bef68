"""DuckDB SQL statements that define the expected query results."""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and expand its placeholders. The SQL expects views named after the input tables."""
    return expand_placeholders(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_placeholders(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a parenthesized subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
