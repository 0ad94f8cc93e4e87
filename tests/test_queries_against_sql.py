"""Check that each query matches its reference SQL in DuckDB on collected, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from earshot.queries.registry import get_all_queries, get_sql_statement
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in get_all_queries().items() if get_sql_statement(query)
}


@pytest.fixture(scope="module")
def folders(data_dir, odd_dir, tmp_path_factory):
    return {
        "collected": data_dir,
        "odd": odd_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since sequential runs on these small tables leave cores idle."""

    def run_query(name, tables):
        return QUERIES_WITH_SQL[name](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as batch_pool, ThreadPoolExecutor(1) as streaming_pool:
        yield {
            (case["name"], case["tables"]): (
                streaming_pool if case["name"].startswith("stream") else batch_pool
            ).submit(run_query, **case)
            for case in cases
        }
        batch_pool.shutdown(cancel_futures=True)
        streaming_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["collected", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, tables):
    expected = run_sql(folders[tables], get_sql_statement(QUERIES_WITH_SQL[name]))
    assert expected.num_rows > 0 or tables == "empty"
    assert_same_rows(results[name, tables].result(), expected)
