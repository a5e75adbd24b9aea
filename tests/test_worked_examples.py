"""Check report and audit queries against hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chainlake.queries.index import QUERIES
from tests.builders import write_tables
from tests.support import rows
from tests.worked_examples import EXAMPLES


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_query(name):
        input_dir = write_tables(root / name, **EXAMPLES[name].tables)
        return rows(QUERIES[name](spark, input_dir), *EXAMPLES[name].columns)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    actual_rows = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in results[name].result()
    ]
    assert actual_rows == EXAMPLES[name].answer
