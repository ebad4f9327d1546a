"""DuckDB SQL reference queries that serve as an independent specification for testing job outputs.

Each package keeps one file per output in its ``sql`` directory. A query may select from the source tables
and from the results of other queries. All queries assume the default run time.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    """Return the names of the outputs that have a SQL specification."""
    return list(_files())


def statement(name: str) -> str:
    """Build a self-contained query for ``name`` over the source tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _files()[cte_name]
        for upstream in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if upstream in _files() and upstream not in ctes:
                add_cte(upstream)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH RECURSIVE " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
