"""Independent DuckDB SQL reference implementations of selected corpus queries over the `documents` table."""

from importlib import resources


def get_statement(name: str) -> str:
    """Return the SQL statement for the named query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
