"""Plain SQL equivalents of the queries, for running in DuckDB against the raw tables.

A template includes another with ``${name}``. Templates used only as subqueries start with ``_``.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"


def has_plain_sql(name: str) -> bool:
    """Return whether the query has an exact SQL equivalent."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def render_sql(name: str) -> str:
    """Render a SQL template, recursively expanding included templates as subqueries."""
    template = Template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    return template.substitute(
        {
            identifier: f"(\n{render_sql(identifier)})"
            for identifier in template.get_identifiers()
        }
    )
