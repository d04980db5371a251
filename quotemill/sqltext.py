"""Load the DuckDB reference queries, stored next to the jobs, that define their expected results.

A query may start with ``-- uses: a, b`` to declare dependencies on ``a.sql`` and ``b.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a reference query exists for ``name``."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the reference query for ``name`` as executable SQL."""
    return load(_SQL_FILES[name])


def load(path: Path) -> str:
    """Load a SQL file as a single query, with its dependencies included as CTEs."""
    *dependencies, (_, query) = _load_with_dependencies(path).items()
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _load_with_dependencies(path: Path) -> dict[str, str]:
    """Load a query and its transitive dependencies, keyed by name in topological order."""
    sql = path.read_text(encoding="utf-8")
    uses_match = re.match(r"-- uses: (.+)", sql)
    queries: dict[str, str] = {}
    for dependency in uses_match[1].split(", ") if uses_match else ():
        queries.update(_load_with_dependencies(_SQL_FILES[dependency]))
    return {**queries, path.stem: sql}
