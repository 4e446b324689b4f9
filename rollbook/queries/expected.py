"""Load the DuckDB reference queries in ``sql``, which compute expected results without Spark.

A statement can reference the input tables and other statements by name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


@cache
def load_statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    sql_dir = resources.files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
    }


def expected_sql(name: str) -> str:
    """Return the named statement as a self-contained query over the input tables."""
    return with_dependencies(load_statements()[name])


def with_dependencies(sql: str) -> str:
    """Prepend the statements that a query depends on as common table expressions."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(text: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
            if name in load_statements() and name not in dependencies:
                collect_dependencies(load_statements()[name])
                dependencies[name] = load_statements()[name]

    collect_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{text})" for name, text in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
