"""Reference SQL queries for validating job results with DuckDB.

A job's query is `sql/<name>.sql` in the job's own package. Views shared by several queries are in
`careroster/sql`. A file declares its dependencies with a `-- uses: a, b` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a job has a reference query. Approximate and ML results have none."""
    return name in _find_sql_files()


def build_job_sql(name: str) -> str:
    """Build a job's query over the input tables, with the views it depends on as CTEs."""
    *views, _ = _resolve_dependencies(name)
    if not views:
        return _read_sql(name)
    ctes = ",\n".join(f"{view} AS (\n{_read_sql(view)})" for view in views)
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})"


def _read_sql(name: str) -> str:
    return _find_sql_files()[name].read_text("utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    direct_deps = uses_match.group(1).split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            [
                *(dep for view in direct_deps for dep in _resolve_dependencies(view)),
                name,
            ]
        )
    )
