"""Reference SQL, in DuckDB's dialect, that defines the expected output of some queries."""

from __future__ import annotations

from importlib import resources


def load_statement(name: str) -> str:
    """Load the named statement from the ``sql`` folder."""
    return (
        resources.files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")
    )
