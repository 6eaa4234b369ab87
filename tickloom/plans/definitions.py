"""Reference implementations of the named queries in plain DuckDB SQL over the input tables.

Each statement is stored next to its query as ``<name>.sql``. Statements deliberately favor simplicity over
scalability: they define the expected results for testing the Spark plans. A ``-- uses: a, b`` line declares
dependencies on other statements, including the shared ones in ``views``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def statement_names() -> list[str]:
    return [name for name, path in _SQL_FILES.items() if path.parent.name != "views"]


def duckdb_sql(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies inlined as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a statement and its transitive dependencies, keyed by name in dependency order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            dependencies |= _resolve_dependencies(dependency)
    return dependencies | {name: sql}
