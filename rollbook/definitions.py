"""Reference SQL definitions of the job outputs.

Each ``sql`` folder next to the jobs contains one DuckDB query per result, written for clarity rather than
scale. The tests compare job outputs against these queries. A ``-- uses: a, b`` line declares a query's
dependencies.
"""

from __future__ import annotations

from pathlib import Path

USES_DIRECTIVE = "-- uses:"

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
}


def list_definitions() -> list[str]:
    return list(_SQL_FILES)


def build_definition_sql(name: str) -> str:
    """Build a self-contained query with its dependencies as CTEs. The input tables must exist as views."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(USES_DIRECTIVE):
            for dependency in line.removeprefix(USES_DIRECTIVE).split(","):
                _collect_dependencies(dependency.strip(), ctes)
    ctes[name] = sql
