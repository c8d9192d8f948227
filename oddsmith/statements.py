"""Reference implementations of the queries in DuckDB SQL, used to verify their results on small datasets.

The statements live in the ``sql`` directories next to the queries and favour clarity over speed. A statement
may read others as tables; it declares those dependencies in a comment line that starts with ``-- uses:``.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_SQL_FOLDERS = ("plans/sql", "streaming/sql")


@cache
def _load_sql_sources() -> dict[str, str]:
    package = resources.files("oddsmith")
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for folder in _SQL_FOLDERS
        for file in package.joinpath(folder).iterdir()
    }


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with its dependencies included as CTEs."""
    sources, ctes = _load_sql_sources(), {}

    def add_cte(cte_name: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", sources[cte_name], re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(
            cte_name, f"{cte_name} AS MATERIALIZED (\n{sources[cte_name]}\n)"
        )

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
