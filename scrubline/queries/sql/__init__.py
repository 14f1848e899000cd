"""Reference implementations of the queries in DuckDB SQL, over views named after warehouse tables.

The statements share no code with the Spark jobs and are not designed to scale. Tests compare their
results with Spark's. ``terms.sql`` defines the shared CTEs, such as events, entities and hits.
"""

import re
from importlib.resources import files

_CTE_PATTERN = re.compile(r"^(\w+) AS \(\n.*?^\)", re.MULTILINE | re.DOTALL)


def read_sql_file(name: str) -> str:
    """Read the named SQL file from this package."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def terms() -> dict[str, str]:
    """Return the shared CTE definitions by name. Each CTE depends only on earlier ones."""
    return {
        match[1]: match[0] for match in _CTE_PATTERN.finditer(read_sql_file("terms"))
    }


def with_ctes(sql: str) -> str:
    """Prepend the shared CTEs that ``sql`` depends on, directly or transitively."""
    required_ctes: list[str] = []
    for name, definition in reversed(terms().items()):
        if re.search(rf"\b{name}\b", " ".join([sql, *required_ctes])):
            required_ctes.insert(0, definition)
    definitions = ",\n".join(required_ctes)
    return (
        f"WITH RECURSIVE\n{definitions}\nSELECT * FROM (\n{sql})"
        if required_ctes
        else sql
    )


def build_query_sql(query_name: str) -> str:
    """Build the complete SQL statement for the named query."""
    return with_ctes(read_sql_file(query_name))
