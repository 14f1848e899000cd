"""Helpers for checking query results against their SQL statements in DuckDB."""

import json
from collections import Counter
from datetime import datetime
from functools import cache
from importlib.resources import files

import duckdb

from scrubline.queries import sql
from scrubline.sources.tables import SCHEMAS

# Names of the queries that have a SQL statement.
QUERIES_WITH_SQL = sorted(
    path.name.removesuffix(".sql")
    for path in files(sql).iterdir()
    if path.name.endswith(".sql") and path.name != "terms.sql"
)

_JSON_COLUMNS = ("payload", "criterion_line")


def connect(tables_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
    return connection


@cache
def connect_with_materialized_terms(tables_dir):
    """Return a cached connection with the shared CTEs materialized once for all statements."""
    connection = connect(tables_dir)
    for name, definition in sql.terms().items():
        connection.execute(
            f"CREATE TABLE {name} AS WITH RECURSIVE {definition} FROM {name}"
        )
    return connection


def _normalize_value(column, value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(value)
    if column in _JSON_COLUMNS and value is not None:
        return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
    return value


def to_row_multiset(table):
    return Counter(
        tuple(_normalize_value(*cell) for cell in row.items())
        for row in table.to_pylist()
    )


def assert_same_rows(actual, relation):
    """Assert that an Arrow table and a DuckDB relation are equal, ignoring row order."""
    expected = relation.to_arrow_table()
    assert actual.column_names == expected.column_names
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])
