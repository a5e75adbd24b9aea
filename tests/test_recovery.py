"""Tests that jobs return the same rows after losing all executor state mid-run."""

import pytest

from chainlake.queries.index import QUERIES
from tests.support import assert_tables_equal, losing_the_executor


@pytest.mark.parametrize(
    "name", ["cosigner_clusters", "export_event_files", "token_transfers"]
)
def test_results_are_unchanged_after_shuffle_and_cache_loss(
    spark, awkward_dir, many_tasks, name
):
    expected = QUERIES[name](spark, awkward_dir).toArrow()
    with losing_the_executor(spark):
        assert_tables_equal(QUERIES[name](spark, awkward_dir).toArrow(), expected)
