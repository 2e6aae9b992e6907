"""Reference DuckDB SQL queries that define each job's expected output, for testing the Spark code.

A job's query is the `.sql` file of the same name in the job's package. Queries can
reference the relations defined in `shared/` by file name.
"""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PLANS_DIR / "shared"


def load_job_queries() -> dict[str, str]:
    """Return a self-contained query over the input tables for each job that has a `.sql` file."""
    paths = [
        path
        for path in sorted(_PLANS_DIR.glob("*/*.sql"))
        if path.parent != _SHARED_SQL_DIR
    ]
    return {
        path.stem: inline_shared_relations(path.read_text("utf-8")) for path in paths
    }


def inline_shared_relations(query: str) -> str:
    """Prepend the shared relations that the query depends on as CTEs."""
    shared = {
        path.stem: path.read_text("utf-8")
        for path in sorted(_SHARED_SQL_DIR.glob("*.sql"))
    }
    cte_names = dict.fromkeys(_resolve_dependencies(query, shared))
    ctes = ",\n".join(f"{name} AS (\n{shared[name]})" for name in cte_names)
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if cte_names else query


def _resolve_dependencies(query: str, shared: dict[str, str]) -> list[str]:
    """Return the shared relations that the query depends on transitively, dependencies first."""
    direct_deps = [
        name for name in shared if re.search(rf"\b(FROM|JOIN)\s+{name}\b", query)
    ]
    return [
        dep
        for name in direct_deps
        for dep in [*_resolve_dependencies(shared[name], shared), name]
    ]
