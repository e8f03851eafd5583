"""Reference SQL definitions of the queries, in DuckDB's dialect, used by the tests to verify query results.

Each SQL file is named after its query and stored next to the query's module. A ``{name}`` placeholder expands to the
subquery in ``common/name.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_COMMON_SQL_DIR = Path(__file__).with_name("common")


def get_sql_definition(query: Callable) -> str | None:
    """Return a self-contained SQL statement over the warehouse tables, or None if the query has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        expand_common_subqueries(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def expand_common_subqueries(statement: str) -> str:
    """Recursively replace ``{name}`` placeholders with the corresponding common subqueries."""

    def load_subquery(match: re.Match) -> str:
        return (
            "(\n"
            + expand_common_subqueries(
                (_COMMON_SQL_DIR / f"{match[1]}.sql").read_text(encoding="utf-8")
            )
            + ")"
        )

    return re.sub(r"\{([a-z_]+)\}", load_subquery, statement)
