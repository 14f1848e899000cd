"""Check that each query returns the same rows as its reference SQL statement.

Queries without reference SQL have dedicated tests elsewhere. Here they are only run with
large-data plans and on empty tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from scrubline.operators.criteria import CRITERIA_SCHEMA
from scrubline.queries import sql
from scrubline.queries.catalog import QUERIES
from tests import duck
from tests.duck import QUERIES_WITH_SQL
from tests.support import (
    LARGE_DATA_CONF,
    STRATEGY_CONFS,
    collect_sorted_rows,
    override_conf,
)

pytestmark = pytest.mark.every_query

QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - set(QUERIES_WITH_SQL))
NON_UTC_CONF = {"spark.sql.session.timeZone": "Pacific/Chatham"}


def run_queries(spark, names, tables_dir, conf):
    """Return a completed future per query. The tables are small, so queries run concurrently."""

    def run_query(name):
        return QUERIES[name](spark, tables_dir).toArrow()

    with override_conf(spark, conf), ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name) for name in sorted(names, reverse=True)
        }


@pytest.fixture(scope="module", params=["sample", "odd", "odd as if large", "empty"])
def results(request, spark, sample_data, odd_warehouse, empty_warehouse):
    """Run the queries selected for testing on a warehouse and return its path and their futures."""
    warehouses = {
        "sample": sample_data / "sf0.001",
        "odd": odd_warehouse,
        "empty": empty_warehouse,
    }
    tables_dir = str(warehouses[request.param.split()[0]])
    dependent_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    query_names = {item.callspec.params["name"] for item in dependent_tests}
    conf = LARGE_DATA_CONF | NON_UTC_CONF if "large" in request.param else {}
    return tables_dir, run_queries(spark, query_names, tables_dir, conf)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, name):
    tables_dir, futures = results
    expected = duck.connect_with_materialized_terms(tables_dir).sql(
        sql.read_sql_file(name)
    )
    duck.assert_same_rows(futures[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_returns_rows_on_edge_case_warehouse(odd_warehouse, name):
    assert (
        duck.connect_with_materialized_terms(odd_warehouse)
        .sql(sql.read_sql_file(name))
        .fetchall()
    )


def test_build_query_sql_includes_required_dependencies(odd_warehouse):
    actual = (
        duck.connect(odd_warehouse)
        .sql(sql.build_query_sql("request_receipts"))
        .to_arrow_table()
    )
    expected = duck.connect_with_materialized_terms(odd_warehouse).sql(
        sql.read_sql_file("request_receipts")
    )
    duck.assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def small_and_large(spark, odd_warehouse):
    confs = ({}, STRATEGY_CONFS["bloom filter"])
    return [
        run_queries(spark, QUERIES_WITHOUT_SQL, odd_warehouse, conf) for conf in confs
    ]


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_same_rows_across_plans(small_and_large, name):
    small, large = (
        duck.to_row_multiset(futures[name].result()) for futures in small_and_large
    )
    assert small == large


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_empty_tables(spark, empty_warehouse, name):
    schemas = (CRITERIA_SCHEMA, CRITERIA_SCHEMA.replace("1-0-0", "2-0-0"))
    summaries = {
        "erased_visitor_estimates": [("all", "", 0, 0)],
        "erase_mixed_schema_criteria": [(schema, 0, 0, 0, 0, 0) for schema in schemas],
    }
    assert collect_sorted_rows(QUERIES[name](spark, empty_warehouse)) == summaries.get(
        name, []
    )
