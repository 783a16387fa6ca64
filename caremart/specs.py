"""Executable specifications that define each query's expected result in DuckDB SQL.

Each specification is stored in `sql/<name>.sql` next to the query's code. It reads the source
tables through views of the same names and is written for clarity, not speed. A directive such as
`-- uses: a, b` makes other specifications available to it as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_spec_names() -> list[str]:
    """Return the names of all specifications, including shared dependencies."""
    return sorted(_files())


def build_spec_sql(name: str) -> str:
    """Build a self-contained statement for a specification, with its dependencies as CTEs."""
    spec_paths = _files()
    ctes: dict[str, str] = {}

    def add_cte(spec_name: str) -> None:
        sql = spec_paths[spec_name].read_text(encoding="utf-8")
        for dependencies in _USES_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(spec_name, sql)

    add_cte(name)
    cte_sql = ",\n".join(f"{spec_name} AS (\n{sql})" for spec_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
