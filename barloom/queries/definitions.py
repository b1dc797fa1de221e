"""Reference SQL definitions, in the DuckDB dialect, that the tests use to verify query results.

Each is stored next to its query as ``<name>.sql``. A first line of ``-- uses: a, b as c`` declares the other
definitions that it reads as tables, with optional aliases.
"""

from __future__ import annotations

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PREFIX = "-- uses:"


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a reference SQL definition."""
    return name in _SQL_FILES


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    if sql.startswith(_USES_PREFIX):
        for dependency_spec in (
            sql.splitlines()[0].removeprefix(_USES_PREFIX).split(",")
        ):
            dependency, _, alias = dependency_spec.strip().partition(" as ")
            _collect_dependencies(dependency, ctes)
            if alias:
                ctes[alias] = f"SELECT * FROM {dependency}"
    ctes.setdefault(name, sql)
