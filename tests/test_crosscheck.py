"""Check each query against its reference SQL, if it has any, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chainlake.queries.crosscheck import load_all_sql
from chainlake.queries.index import QUERIES
from chainlake.session import overridden
from tests.builders import write_tables
from tests.support import (
    MULTI_PARTITION_CONF,
    assert_tables_equal,
    data_dir,
    connect_duckdb,
)

SQL = load_all_sql()


@pytest.fixture(scope="module")
def folders(awkward_dir, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {"sample": data_dir("sf0.01"), "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield futures for the selected queries, run concurrently as each leaves most cores idle."""

    def run_query(name, dataset):
        session = spark.newSession()
        with overridden(session, MULTI_PARTITION_CONF if dataset == "awkward" else {}):
            return QUERIES[name](session, folders[dataset]).toArrow()

    items = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"]) for item in items
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_reference_sql(results, folders, name, tables):
    expected = connect_duckdb(folders[tables]).sql(SQL[name]).to_arrow_table()
    assert_tables_equal(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL.keys()))
@pytest.mark.parametrize("tables", ["empty"])
def test_query_without_reference_sql_handles_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == 0
