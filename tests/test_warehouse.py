"""Tests for loading exports into a warehouse via JDBC and load scripts. All events are synthetic."""

import duckdb
import pytest
from chainlake.plans import load, scripts
from chainlake.plans.daily import DailyRun
from chainlake.queries import jobs
from chainlake.session import overridden
from chainlake.sources.tables import read_table
from chainlake.storage.jdbc import Warehouse
from tests.builders import (
    DAY_2,
    DAY_3,
    make_event,
    to_log_line,
    node,
    optional,
    make_payload,
)
from tests.support import data_dir, rows

# Across three dates, `n` widens, `late` gets its first type, `code` becomes a string and `N` is added.
SCHEMA_DRIFT_EVENTS = [
    make_event(
        "S.It's",
        make_payload(
            n=node("UInt8", "7"), late=optional(None), code=node("Int32", "12")
        ),
    ),
    make_event(
        "S.It's",
        make_payload(code=node("String", "x" * 300), n=node("Int64", "5000000000")),
        file_date=DAY_2,
    ),
    make_event(
        "S.It's",
        make_payload(
            N=node("UFix64", "1.5"),
            late=node("UInt16", "9"),
            payer=node("Address", "0x01"),
        ),
        file_date=DAY_3,
    ),
]


class DuplicateWriteWarehouse(Warehouse):
    """Writes every row twice to simulate tasks that fail right after committing and are retried."""

    def append(self, staged_df, table):
        super().append(staged_df, table)
        super().append(staged_df, table)


def test_load_script_references_configured_path_for_each_exported_table(spark):
    input_dir = data_dir("sf0.001")
    with overridden(spark, {scripts.EXPORTS_SETTING: "s3://made-up/exports"}):
        lines = [
            line for _, line in jobs.generate_load_scripts(spark, input_dir).collect()
        ]
    tables = rows(jobs.generate_table_ddl(spark, input_dir), "file_date", "table_name")
    source_paths = sorted(line.split(" from '")[1].split("/part-")[0] for line in lines)
    expected_paths = (
        f"s3://made-up/exports/file_date={day}/table_name={name}"
        for day, name in tables
    )
    assert source_paths == sorted(expected_paths)
    assert len({line.split(" (")[0] for line in lines}) == len(
        {name for _, name in tables}
    )
