"""Reference definitions of the queries, written as unoptimized, brute-force DuckDB SQL.

Each definition is stored in the ``sql`` directory next to its query and serves as its specification:
the tests compare their results. A ``$name`` placeholder expands to the SQL of another definition.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def read_sql_definition(name: str) -> str:
    """Return the expanded SQL statement. It expects the dataset's tables to be registered under their own names."""
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: f"\n{read_sql_definition(match[1])}",
        _SQL_FILES[name].read_text(),
    )
