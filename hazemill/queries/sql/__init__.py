"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

`NAME.sql` defines the query of that name, or an intermediate step shared by several queries. The
statements read the input tables as views, and the tests compare the Spark results against them. A
`-- uses: a, b` line declares dependencies on other statements, which can then be read as tables.
"""

import re
from functools import cache
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_load_sql_files())


def _resolve_dependency_order(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    ordered_deps = [
        step for dep in direct_deps for step in _resolve_dependency_order(dep)
    ]
    return list(dict.fromkeys([*ordered_deps, name]))


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{step} AS (\n{_load_sql_files()[step]})"
        for step in _resolve_dependency_order(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
