"""Reference implementations of the queries in plain DuckDB SQL, used to cross-check the Spark jobs.

Each statement is named after its query and stored in the ``sql`` folder next to it. It reads the input
tables as views and may depend on other statements, declared in a ``-- uses:`` comment. The
statements favor readability over scalability.
"""

from functools import cache
from pathlib import Path

DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has a SQL equivalent."""
    return name in _load_statements()


def build_duckdb_sql(name: str, **overrides: str) -> str:
    """Build a self-contained statement for a query. ``overrides`` replace the SQL of its dependencies by name."""
    statements = _load_statements() | overrides
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{statements[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    comments = [
        line.removeprefix(DEPENDENCY_PREFIX)
        for line in _load_statements()[name].splitlines()
        if line.startswith(DEPENDENCY_PREFIX)
    ]
    direct_deps = [dep.strip() for comment in comments for dep in comment.split(",")]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
