"""Reference SQL for validating query results against a second engine.

Each ``<name>.sql`` file sits next to the code it specifies and runs on DuckDB, over views named after the
delivery archive tables. A ``-- uses: a, b`` directive includes other specifications as CTEs, and
``a as raw_orders`` makes subsequent ones read ``a`` in place of that table. Timestamps are timezone-naive UTC.
"""

from __future__ import annotations

import re
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses:(.*)", re.MULTILINE)
SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_specification(name: str) -> str:
    """Build the full SQL statement for a specification, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(entry: str) -> None:
        cte_name, _, alias = entry.strip().partition(" as ")
        sql = SQL_FILES[cte_name].read_text(encoding="utf-8")
        for dependencies in USES_PATTERN.findall(sql):
            for dependency in dependencies.split(","):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)
        if alias:
            ctes[alias] = f"SELECT * FROM {cte_name}"

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
