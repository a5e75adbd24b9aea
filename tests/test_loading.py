"""Tests for raw log jobs: validation, export, loading and registration.

The malformed lines are synthetic.
"""

import pytest
from chainlake.plans import load, register, registry
from chainlake.plans.daily import DailyRun
from chainlake.sources.tables import read_table
from tests.builders import make_event, to_log_line, make_payload
from tests.support import rows


def test_registration_is_idempotent_and_preserves_existing_entries(
    spark, lake, awkward_dir
):
    catalog_df = read_table(spark, awkward_dir, "dataset_entries")
    lake.datasets.replace(catalog_df)
    lake.definitions.replace(read_table(spark, awkward_dir, "ddl_lines"))
    register.register_days(lake, lake.definitions.days())
    rerun_df = register.register_days(lake, lake.definitions.days())
    assert {row.outcome for row in rerun_df.collect()} == {"present"}
    entries = rows(lake.datasets.read())
    assert entries[:-2] == rows(catalog_df)
    assert [entry[:4] for entry in entries[-2:]] == [
        (10, 1, "test", "a_b"),
        (11, 1, "test", "latest.test.x"),
    ]
    reject_counts_df = lake.stray_definitions.read().groupBy("reason").count()
    assert rows(reject_counts_df) == [("cut_statement", 4), ("not_a_statement", 8)]
