"""Reference DuckDB SQL that defines each query's expected result, independently of the Spark implementation."""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build the query for ``<name>.sql``, including the SQL files it references as CTEs in dependency order."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(
            r"(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[cte_name]
        ):
            if has_statement(dependency) and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
