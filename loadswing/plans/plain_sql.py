"""DuckDB SQL reference implementations, used to document and independently verify the queries.

The statements in `sql/` use ordinary windows and joins and are not optimized for scale. A statement
can include another as a subquery with a `{name}` placeholder.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def load_sql(name: str) -> str:
    """Load the SQL statement `name`, recursively expanding its placeholders.

    The statement expects views named after the input tables.
    """
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda match: f"(\n{load_sql(match[1])})", template)


def list_sql_names() -> list[str]:
    """Return the sorted names of all SQL statements, including shared subqueries."""
    return sorted(path.name.removesuffix(".sql") for path in _SQL_FOLDER.iterdir())
