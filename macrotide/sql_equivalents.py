"""Equivalent DuckDB SQL, stored alongside the queries as independent reference implementations.

``<name>.sql`` contains one statement over the source tables. A directive such as ``-- uses: readings, spine``
declares dependencies on other SQL files, which are included as CTEs that the statement can select from.
"""

import functools
import re
from pathlib import Path

USES_PATTERN = re.compile(r"-- uses: (.+)")


def get_equivalent_sql(name: str) -> str:
    """Return self-contained SQL for the query ``name``, with its dependencies included as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_files()[cte_name].read_text('utf-8')})"
        for cte_name in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def has_equivalent_sql(name: str) -> bool:
    """Return whether the query ``name`` has an equivalent SQL file."""
    return name in _files()


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for names in USES_PATTERN.findall(_files()[name].read_text("utf-8"))
        for dep in names.split(", ")
    ]
    all_deps = [
        cte_name for dep in direct_deps for cte_name in _resolve_dependencies(dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))


@functools.cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
