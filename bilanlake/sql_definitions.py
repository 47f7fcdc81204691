"""Load the DuckDB SQL reference implementations stored alongside the jobs.

The queries are kept simple and share no code or constants with the jobs, so the tests can
cross-check the two. Each file is named after the relation it defines and lists its dependencies
in a ``-- uses:`` comment.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Map each relation name to a self-contained query over the tables of a data directory."""
    sql_by_name = {
        file.stem: file.read_text(encoding="utf-8")
        for directory in (Path(__file__).parent, *extra_dirs)
        for file in directory.rglob("*.sql")
    }

    def resolve_deps(name: str) -> list[str]:
        deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return [*(relation for dep in deps for relation in resolve_deps(dep)), name]

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in dict.fromkeys(resolve_deps(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
