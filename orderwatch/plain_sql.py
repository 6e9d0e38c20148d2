"""Reference implementations of the queries in DuckDB SQL.

The statements live in each package's ``sql`` directory. They favour clarity over speed, and the tests
check the Spark jobs against them. A ``-- uses: a, b`` line declares a statement's dependencies.
"""

from __future__ import annotations

import re
from pathlib import Path

STATEMENTS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, with all its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    sql = STATEMENTS[name].read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            _collect_ctes(dependency, ctes)
    ctes.setdefault(name, sql)
