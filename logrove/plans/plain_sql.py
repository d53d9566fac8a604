"""Reference DuckDB SQL for the plans, used as a readable specification and to validate the Spark code.

``sql/NAME.sql`` implements the plan of that name and expects the exported tables as views. A ``$other``
placeholder expands to another file's query. ``sql/shared`` holds subqueries that are not standalone plans.
"""

import re
from importlib.resources import files

_SQL_DIR = files("logrove.plans") / "sql"


def list_sql_plans() -> list[str]:
    """Return the sorted names of the plans that have a SQL implementation."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def load_sql(name: str) -> str:
    """Load the SQL for a plan or shared subquery, expanding placeholders recursively."""
    path = _SQL_DIR / f"{name}.sql"
    template = (
        path if path.is_file() else _SQL_DIR / "shared" / f"{name}.sql"
    ).read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"({load_sql(match[1])})", template)
