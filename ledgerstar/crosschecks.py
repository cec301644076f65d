"""Reference queries in DuckDB SQL that the tests compare job output against.

Each query is named after its job and stored in an adjacent ``sql`` directory. It reads each input from a view
of the same name. A first-line directive such as ``-- uses: a, b`` includes other queries as CTEs.
Queries whose names start with an underscore are helpers used only as dependencies.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"-- uses: (.+)")


def load_sql_statements() -> dict[str, str]:
    """Return the reference queries by job name, with transitive dependencies inlined as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        directive = _USES_DIRECTIVE_PATTERN.match(sql_by_name[name])
        direct_deps = directive.group(1).split(", ") if directive else []
        return list(
            dict.fromkeys(
                dep
                for direct_dep in direct_deps
                for dep in (*resolve_dependencies(direct_dep), direct_dep)
            )
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS (\n{sql_by_name[dep]})" for dep in resolve_dependencies(name)
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})"
            if ctes
            else sql_by_name[name]
        )

    return {name: build_query(name) for name in sql_by_name if not name.startswith("_")}
