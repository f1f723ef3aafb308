"""Reference implementations of the named queries in DuckDB SQL, used to verify results in tests.

Each file is a single SELECT over the input tables. It may also reference another file's query by name.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> list[str]:
    return sorted(
        f.name[:-4] for f in files(__name__).iterdir() if f.name.endswith(".sql")
    )


def get_standalone_query(name: str) -> str:
    """Return the named query as standalone SQL that depends only on the input tables."""
    return prepend_ctes(_text(name))


def prepend_ctes(query: str) -> str:
    """Prepend a CTE for each named query that `query` depends on, directly or transitively."""
    query_names, ctes = names(), {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in query_names and name not in ctes:
                collect_dependencies(_text(name))
                ctes[name] = f"{name} AS (\n{_text(name)})"

    collect_dependencies(query)
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query})"


def _text(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
