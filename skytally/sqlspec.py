"""Reference SQL for validating query results with DuckDB.

Each statement is stored in the `sql` directory next to its query. A header line such as
`-- uses: readings, positions` declares the other statements that it reads as tables.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("**/sql/*.sql")}


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the statement and its transitive dependencies in topological order."""
    sql = _files()[name].read_text(encoding="utf-8").strip()
    statements: dict[str, str] = {}
    if sql.startswith(_DEPENDENCY_PREFIX):
        header, sql = sql.split("\n", 1)
        for dependency in header.removeprefix(_DEPENDENCY_PREFIX).split(","):
            statements |= _resolve_dependencies(dependency.strip())
    return statements | {name: sql}


def has_sql(name: str) -> bool:
    """Return whether reference SQL exists for `name`. Estimates and trained models have none."""
    return name in _files()


def build_sql(name: str) -> str:
    """Build one statement, with its dependencies as CTEs, over views named after the standard tables."""
    statements = _resolve_dependencies(name)
    result_sql = statements.pop(name)
    ctes = [
        f"{cte_name} AS (\n{sql}\n)"
        for cte_name, sql in {**statements, "result": result_sql}.items()
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"
