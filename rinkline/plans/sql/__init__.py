"""DuckDB reference implementations of the queries, written for clarity rather than performance.

Each `<query>.sql` references the input tables by name. A `-- uses: a, b` directive includes other files from this
directory or `parts/` as CTEs.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL reference implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_query_sql(name: str) -> str:
    """Build a self-contained SQL statement for query `name`, including its dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = next(_SQL_DIR.rglob(f"{cte_name}.sql")).read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        sql_by_name.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
