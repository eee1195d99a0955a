"""Load the DuckDB SQL statements stored alongside the queries.

Statements read views named after the input tables. A statement can declare dependencies on other
statements in its first line, for example ``-- uses: history, enriched_sales``.
"""

import re
from collections.abc import Sequence
from pathlib import Path

PLANS_FOLDER = Path(__file__).parent

_USES_PATTERN = re.compile(r"-- uses: (.+)")


def load_statement(name: str, folders: Sequence[Path] = (PLANS_FOLDER,)) -> str:
    """Load ``<name>.sql`` with its transitive dependencies as common table expressions."""
    paths = {path.stem: path for folder in folders for path in folder.rglob("*.sql")}
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        if uses_match := _USES_PATTERN.match(sql):
            for dependency in uses_match[1].split(", "):
                add_cte(dependency)
        sql_by_name.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
