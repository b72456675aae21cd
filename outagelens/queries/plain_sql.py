"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements favour clear correctness over performance, and share no code with the operators.
Each is stored in ``<name>.sql`` next to its query. A first line like ``-- uses: prepare_permits``
declares other statements as table dependencies, and ``${name}`` includes the text of another file.
"""

import re
from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained statement with all of its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{get_statement_body(cte)})" for cte in resolve_build_order(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def get_statement_body(name: str) -> str:
    """Return a statement with includes expanded, for a database that has its dependency tables."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: get_statement_body(match[1]).rstrip(),
        _load_sql_files()[name],
    )


def resolve_build_order(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order, followed by itself."""
    first_line = _load_sql_files()[name].partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).split(",")
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    all_deps = [
        dep
        for direct_dep in direct_deps
        for dep in resolve_build_order(direct_dep.strip())
    ]
    return list(dict.fromkeys([*all_deps, name]))


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.stem: file.read_text("utf-8")
        for file in Path(__file__).parent.rglob("*.sql")
    }
