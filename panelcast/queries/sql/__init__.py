"""Independent reference implementations of each query, written in DuckDB SQL over the standard tables.

A file may start with `-- uses: a, b as c` to read the results of the files `a` and `b` as tables `a` and `c`.
"""

import re
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> set[str]:
    """Return the names of all SQL statements."""
    files = resources.files(__name__).iterdir()
    return {
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    }


def get_statement(name: str) -> str:
    """Return a runnable SQL statement with its dependencies inlined as CTEs."""
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    dependencies = [
        entry.split(" as ")
        for line in _USES_PATTERN.findall(sql)
        for entry in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{entry[-1]} AS (\n{get_statement(entry[0])})" for entry in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
