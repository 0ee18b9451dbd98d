"""DuckDB SQL reference implementations of the exact queries.

The statements live in the ``sql`` directory next to each package's queries. They favor clarity
over scalability, and the tests compare the Spark results against them. A statement with a
``-- uses: a, b`` header can select from statements ``a`` and ``b`` as CTEs. ``a over b`` includes
``a`` with ``b`` substituted for the daily history table, ``silver_snapshots``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def list_statement_names() -> list[str]:
    """Return the names of all SQL statements, including shared dependencies."""
    return list(_SQL_FILES)


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    header = re.match(r"-- uses: (.+)", sql)
    statements = {}
    for dependency in header[1].split(", ") if header else ():
        cte_name, _, source_override = dependency.partition(" over ")
        statements |= _resolve_dependencies(source_override or cte_name)
        if source_override:
            statements[cte_name] = definition(cte_name).replace(
                "silver_snapshots", source_override
            )
    return statements | {name: sql}


def definition(name: str) -> str:
    """Build a self-contained SQL query over the input tables, with dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
