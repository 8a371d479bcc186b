"""Reference implementations of the exact queries in plain DuckDB SQL.

The statements refer to the tables and feeds by name. They favour clarity over scalability and share
no logic with the Spark jobs, so the tests use them as an independent oracle.
A ``{{name}}`` placeholder expands to the contents of ``parts/name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def get_statement(name: str) -> str:
    """Return the SQL for a query, with all placeholders expanded."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: get_statement(f"parts/{match[1]}").rstrip(),
        template,
    )
