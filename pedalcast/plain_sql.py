"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements are in the ``sql`` folder next to their jobs. They favor simplicity, including
cross joins and whole-group windows, and the tests compare job output against them.
A statement may reference the result of another by name.
"""

import re
from functools import cache
from pathlib import Path


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained statement with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{dependency} AS (\n{_load_sql_files()[dependency]})"
        for dependency in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order, followed by ``name``."""
    referenced_tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
    dependencies = [
        dependency
        for table in referenced_tables
        if table in _load_sql_files()
        for dependency in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))
