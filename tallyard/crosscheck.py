"""DuckDB reference queries for validating jobs with exact results against a second engine.

The query for job `<name>` is stored as `sql/<name>.sql` in the job's package. Queries favor
readability over speed and expect the raw tables as views of the same names. A query may reference
any other query as a table and call the exactly rounded `percent(a, b)` and `quotient(a, b)` macros.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}

_RATIO_SQL_TEMPLATE = "CAST(CAST({0} * CAST({1} * 100 AS HUGEINT) // nullif(CAST({2} * 100 AS HUGEINT), 0) AS BIGINT) * 0.001"
_RATIO_SCALE_FACTORS = {"percent": 100_000, "quotient": 1_000}


def build_standalone_sql(query: str) -> str:
    """Return `query` with ratio macros expanded and its dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in SQL_FILES and name not in ctes:
                dependency_sql = SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                ctes[name] = dependency_sql

    collect_dependencies(query)
    cte_sql = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in {**ctes, "result": query}.items()
    )
    return re.sub(
        r"\b(percent|quotient)\((\w+), (\w+)\)",
        lambda match: _RATIO_SQL_TEMPLATE.format(
            _RATIO_SCALE_FACTORS[match[1]], match[2], match[3]
        )
        + " AS DECIMAL(18,2))",
        f"WITH {cte_sql}\nSELECT * FROM result",
    )


def get_job_sql(job: Callable) -> str:
    """Return a job's standalone reference query. Raises `KeyError` if the job has no SQL equivalent."""
    return build_standalone_sql(SQL_FILES[job.__name__].read_text(encoding="utf-8"))
