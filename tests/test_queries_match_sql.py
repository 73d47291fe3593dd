"""Compare every query that has an exact result against its reference SQL in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from adledger.registry import all_queries
from tests.compare import SQL_BY_QUERY, assert_same_rows, run_sql

QUERIES = all_queries()


@pytest.fixture(scope="module", params=["awkward_rows", "sample_tables"])
def folder(request, awkward_dir, data_dir) -> str:
    return str(awkward_dir if request.param == "awkward_rows" else data_dir / "sf0.01")


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a future for each selected query, keyed by name. Small jobs mostly wait, so they run concurrently."""
    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_query(name: str):
        return QUERIES[name](spark, folder).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_its_sql(results, folder, name):
    assert_same_rows(results[name].result(), run_sql(SQL_BY_QUERY[name], folder))


def test_exact_queries_have_reference_sql_except_root_cause():
    exact_queries = {
        name
        for name, query in QUERIES.items()
        if not name.startswith("approx_") and ".models." not in query.__module__
    }
    assert exact_queries - set(SQL_BY_QUERY) == {"revenue_change_root_cause"}
