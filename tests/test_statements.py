"""Test that every query with a reference SQL statement returns the same result as that statement."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from ledgersieve.queries.catalog import all_queries
from ledgersieve.queries.statements import render_statement, list_statements
from tests.building import LARGE_TABLE_CONF, settings
from tests.comparing import assert_same_table, run_sql

QUERIES = all_queries()


def run_selected_queries(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the queries for all selected tests that use the requesting fixture.

    Small queries spend most of their time waiting, so they run concurrently.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in (test.callspec.params["name"] for test in tests)
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, tiny_dir) -> dict[str, Future]:
    return run_selected_queries(request, spark, tiny_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir) -> dict[str, Future]:
    with settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.session.timeZone": "America/St_Johns"}
    ):
        return run_selected_queries(request, spark, awkward_dir)


@pytest.mark.parametrize("name", list_statements())
def test_query_matches_sql_on_sample_data(sample_results, tiny_dir, name):
    assert_same_table(
        sample_results[name].result(), run_sql(render_statement(name), tiny_dir)
    )


@pytest.mark.parametrize("name", list_statements())
def test_query_matches_sql_on_edge_cases_with_large_table_plans(
    awkward_results, awkward_dir, name
):
    assert_same_table(
        awkward_results[name].result(), run_sql(render_statement(name), awkward_dir)
    )
