"""Load the DuckDB reference queries, stored alongside the jobs, that define each job's expected output."""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load a statement with its dependencies inlined. It expects the exported tables to be registered by name."""
    return with_dependencies(_find_sql_files()[name].read_text(encoding="utf-8"))


def with_dependencies(sql: str) -> str:
    """Prepend a CTE for each dependency declared in a line such as `-- uses: a, b as c`."""
    dependencies = [
        entry.split(" as ")
        for line in _USES_PATTERN.findall(sql)
        for entry in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{names[-1]} AS MATERIALIZED (\n{load_statement(names[0])})"
        for names in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
