"""Reference SQL (DuckDB dialect) that defines each job's expected output, independently of the Spark implementation.

Each result is defined by ``sql/<name>.sql`` in its job's package. A query reads the raw tables and any other
results listed in its ``-- uses:`` line. The tests validate every job against its definition.
"""

import re
from collections.abc import Mapping
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def load(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL definitions from the library and ``extra_dirs``, keyed by name."""
    sql_dirs = [*Path(__file__).parent.glob("*/sql"), *extra_dirs]
    return {
        path.stem: path.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for path in sql_dir.glob("*.sql")
    }


def _resolve_dependencies(name: str, definitions: Mapping[str, str]) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(definitions[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            cte
            for dep in direct_deps
            for cte in (*_resolve_dependencies(dep, definitions), dep)
        )
    )


def build_statement(name: str, definitions: Mapping[str, str]) -> str:
    """Build a self-contained SQL statement for a result, including all of its dependencies as CTEs."""
    ctes = (
        f"{cte} AS MATERIALIZED (\n{definitions[cte]})"
        for cte in (*_resolve_dependencies(name, definitions), name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
