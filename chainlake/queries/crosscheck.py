"""Reference DuckDB SQL for validating the results of the Spark queries.

``sql/<query>.sql`` is written for clarity, not for scale. A line ``-- include: <name>`` expands to
the common table expressions in ``sql/shared/<name>.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


def expand_includes(sql: str) -> str:
    """Recursively expand the include directives in ``sql``."""
    return _INCLUDE_PATTERN.sub(
        lambda match: expand_includes(
            (_SQL_DIR / "shared" / f"{match[1]}.sql").read_text("utf-8")
        ),
        sql,
    )


def load_all_sql() -> dict[str, str]:
    """Load all reference SQL statements with includes expanded, keyed by query name."""
    return {
        path.name.removesuffix(".sql"): expand_includes(path.read_text("utf-8"))
        for path in sorted(_SQL_DIR.iterdir(), key=lambda path: path.name)
        if path.name.endswith(".sql")
    }
