"""Reference SQL for validating the jobs' results with DuckDB.

Each statement lives in the ``sql`` folder next to its job and defines the expected result as directly
as possible, without the job's scaling optimizations. Two comment directives link the statements:
``-- uses: a, b`` declares a statement's dependencies, and ``-- rentals: c`` replaces the rental table
with the result of statement ``c`` in both the statement and its dependencies.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }


def _parse_directive(name: str, directive: str) -> list[str]:
    matches = re.findall(
        rf"^-- {directive}: (.+)$", _load_sql_files()[name], re.MULTILINE
    )
    return [value.strip() for match in matches for value in match.split(",")]


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the statements that ``name`` depends on, in topological order."""
    ctes: dict[str, str] = {}
    for dependency in _parse_directive(name, "uses"):
        if _parse_directive(dependency, "rentals"):
            ctes[dependency] = build_statement(dependency)
        else:
            ctes |= {
                **_resolve_dependencies(dependency),
                dependency: _load_sql_files()[dependency],
            }
    return ctes


def has_statement(name: str) -> bool:
    """Return whether a reference SQL statement exists for ``name``."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained query over views named after the source tables."""
    rental_override = {
        "rental": build_statement(dependency)
        for dependency in _parse_directive(name, "rentals")
    }
    ctes = {
        **rental_override,
        **_resolve_dependencies(name),
        name: _load_sql_files()[name],
    }
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
