"""Reference SQL definitions of the query results.

Each definition lives in `<query name>.sql` next to the query's code. It targets DuckDB, is not tuned for scale, and
provides the expected result when testing the Spark job. A first line such as `-- uses: facts, observations as raw_rows`
declares the other definitions that it reads as tables, with optional aliases.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses: "


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the CTEs for a definition and its dependencies in topological order; empty for an input table."""
    if not has_sql_definition(name):
        return {}
    sql = _read_sql_files()[name]
    uses = (
        sql.partition("\n")[0].removeprefix(_USES_PREFIX).split(", ")
        if sql.startswith(_USES_PREFIX)
        else []
    )
    ctes = {}
    for dependency, _, alias in (entry.partition(" as ") for entry in uses):
        ctes |= _resolve_dependencies(dependency)
        if alias:
            ctes[alias] = f"SELECT * FROM {dependency}\n"
    return ctes | {name: sql}


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a SQL definition. Fitted models and estimates do not."""
    return name in _read_sql_files()


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM {name}"
