"""Reference implementations of the queries in plain DuckDB SQL.

Each query's SQL is in the ``sql`` folder next to its code, and the shared views are in this package.
The SQL favors clear correctness over performance, and the tests validate the Spark jobs against it.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEWS = {path.stem: path for path in Path(__file__).parent.glob("*.sql")}


def get_query_sql(query: Callable) -> str | None:
    """Return the self-contained SQL for a query function over the raw tables, or None if it has none."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_views(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def with_shared_views(statement: str) -> str:
    """Prepend the shared views that a statement references as CTEs, in dependency order."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in _VIEWS and name not in ctes:
                view_sql = _VIEWS[name].read_text(encoding="utf-8")
                collect_ctes(view_sql)
                ctes[name] = f"{name} AS (\n{view_sql})"

    collect_ctes(statement)
    return (
        "WITH "
        + ",\n".join([*ctes.values(), f"result AS (\n{statement}\n)"])
        + "\nSELECT * FROM result"
    )
