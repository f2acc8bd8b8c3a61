"""Reference DuckDB queries over the datasets. Tests compare each plan's output with the result of its query.

``<plan>.sql`` may reference the views defined in ``views/`` by file name.
"""

import re
from importlib.resources import files


def _load_statements(*path_parts: str) -> dict[str, str]:
    entries = files(__name__).joinpath(*path_parts).iterdir()
    sql_files = (entry for entry in entries if entry.name.endswith(".sql"))
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in sql_files
    }


def plans_with_sql() -> list[str]:
    return sorted(_load_statements())


def expected_sql(plan: str) -> str:
    """Return a plan's reference query as a single statement, with the views it depends on prepended as CTEs."""
    views = _load_statements("views")
    required_views: dict[str, str] = {}

    def collect_view_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in views and name not in required_views:
                collect_view_dependencies(views[name])
                required_views[name] = views[name]

    statement = _load_statements()[plan]
    collect_view_dependencies(statement)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in required_views.items()
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{statement})" if required_views else statement
    )
