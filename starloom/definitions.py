"""Reference SQL queries that define the expected output of jobs.

Each ``sql/<name>.sql`` file in a package holds a DuckDB query over the raw tables, written for clarity rather than
performance. The tests validate the Spark jobs against these queries. A ``-- uses: a, b`` line declares the other
queries that a query depends on.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_query(name: str) -> str:
    """Load the query ``name`` with its dependencies prepended as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            (path,) = _PACKAGE_DIR.glob(f"*/sql/{cte_name}.sql")
            sql = path.read_text(encoding="utf-8")
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(","):
                    add_cte(dependency.strip())
            ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
