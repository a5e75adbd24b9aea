"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from chainlake.operators.blocks import get_sealed_blocks
from chainlake.plans import load
from chainlake.queries.index import QUERIES
from tests.builders import DAY_1, make_event, to_log_line
from tests.support import data_dir


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, plan_of):
    return lambda name: plan_of(QUERIES[name](spark, data_dir("sf0.001")))


@pytest.mark.parametrize(
    "name",
    [
        "daily_purchase_revenue",
        "distinct_signatures",
        "pack_payload_values",
        "payload_field_rows",
        "profile_event_fields",
        "swap_hourly_candles",
        "token_daily_balances",
        "typed_purchase_table",
    ],
)
def test_payload_is_parsed_once_without_python_udfs(query_plan, name):
    plan = query_plan(name)
    assert plan.count("from_json(") == 1
    assert not re.search("Python|InArrow|InPandas", plan)


@pytest.mark.parametrize(
    "name",
    [
        "decode_block_objects",
        "nested_payload_leaves",
        "payload_field_rows",
        "scan_raw_events",
    ],
)
def test_row_level_queries_do_not_shuffle(query_plan, name):
    assert "Exchange" not in query_plan(name)


@pytest.mark.parametrize(
    "name",
    [
        "archive_coverage_by_day",
        "daily_active_accounts",
        "event_volume_anomalies",
        "event_volume_rollup",
        "reconcile_block_objects",
        "truncate_at_missing_tx",
        "weekly_retention_cohorts",
    ],
)
def test_unused_large_columns_are_pruned(query_plan, name):
    plan = query_plan(name)
    assert not re.search(r"ReadSchema: .*(payload|content)", plan)
    assert not re.search("Cartesian|NestedLoop", plan)


def test_event_type_filters_are_pushed_down(query_plan):
    assert re.search(
        r"PushedFilters: .*Market\.Purchased", query_plan("daily_purchase_revenue")
    )
    assert re.search(
        r"PushedFilters: .*StringEndsWith", query_plan("swap_hourly_candles")
    )


def test_height_and_time_filters_are_pushed_down_to_header_scan(chain, plan_of):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", plan_of(get_sealed_blocks(chain.headers, [DAY_1]))
    )
    assert (
        "LessThanOrEqual(height" in pushed_filters
        and "LessThan(block_ts" in pushed_filters
    )
