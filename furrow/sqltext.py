"""Load the DuckDB reference SQL that defines each query's result independently of Spark.

The statements live in ``sql`` folders next to the code, and the tests compare their results with
Spark's. A statement declares its dependencies with lines such as ``-- uses: daily_weather``.
``-- uses: a as b`` substitutes statement ``a`` wherever ``b`` is referenced.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (\w+)(?: as (\w+))?$", re.MULTILINE)


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements in the package."""
    return set(_find_sql_files())


def load_sql(name: str, *extra_folders: Path) -> str:
    """Build a self-contained query over the source tables, with dependencies inlined as CTEs."""
    sql_files = _find_sql_files(*extra_folders)
    ctes: dict[str, str] = {}

    def resolve_statement(statement_name: str) -> str:
        sql = sql_files[statement_name].read_text(encoding="utf-8")
        for dependency, alias in _USES_PATTERN.findall(sql):
            if (alias or dependency) not in ctes:
                ctes[alias or dependency] = resolve_statement(dependency)
        return sql

    ctes["result"] = resolve_statement(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM result"


def _find_sql_files(*extra_folders: Path) -> dict[str, Path]:
    folders = (Path(__file__).parent, *extra_folders)
    return {path.stem: path for folder in folders for path in folder.rglob("*.sql")}
