"""Reference implementations of the exact corpus queries, in plain DuckDB SQL over ``documents``."""

from __future__ import annotations

from importlib.resources import files


def get_statement(name: str) -> str:
    """Return the SQL text of the named statement."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
