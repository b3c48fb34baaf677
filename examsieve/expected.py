"""Reference SQL that defines the expected output of each job.

Statements are written in DuckDB's dialect and stored in the ``sql`` folder next to their job. They
favour clarity over scalability and share no logic with the jobs, so they are an independent check.
A first line of the form ``-- uses: a, b`` lets a statement query other statements as tables.
``{{name}}`` inlines a whole statement, so it runs against tables the enclosing query redefines.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib import resources

_PACKAGES = ("examsieve.plans", "examsieve.streaming")
_DEPENDENCY_PREFIX = "-- uses:"


def list_statement_names() -> list[str]:
    """Return all statement names. Most match a job; a few are shared dependencies."""
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    deps: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        header = _load_sql_files()[current].partition("\n")[0]
        deps[current] = (
            header.partition(_DEPENDENCY_PREFIX)[2].replace(",", " ").split()
        )
        pending += [dep for dep in deps[current] if dep not in deps]
    ctes = (
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in TopologicalSorter(deps).static_order()
    )
    query = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return re.sub(r"\{\{(\w+)\}\}", lambda match: build_statement(match[1]), query)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in resources.files(package).joinpath("sql").iterdir()
    }
