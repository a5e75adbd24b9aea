"""Tests for configuring a SparkSession and sharing it between threads."""

from threading import Barrier

import pytest

from chainlake.session import build_session, overridden, run_concurrently

CONF_KEY = "spark.sql.files.maxRecordsPerFile"


def test_user_config_takes_precedence_over_recommended_defaults(spark):
    session = build_session()
    assert session.conf.get("spark.sql.session.timeZone") == "Pacific/Chatham"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_overlapping_overrides_stay_active_until_last_exit(spark):
    first = overridden(spark, {CONF_KEY: "5"})
    second = overridden(spark, {CONF_KEY: "5"})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(CONF_KEY) == "5"
    assert spark.conf.get(CONF_KEY, None) is None


def test_nested_override_restores_outer_value_on_exit(spark):
    with overridden(spark, {CONF_KEY: "5"}):
        with overridden(spark, {CONF_KEY: "6"}):
            assert spark.conf.get(CONF_KEY) == "6"
        assert spark.conf.get(CONF_KEY) == "5"


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    barrier, results = Barrier(2, timeout=30), []

    def fail():
        barrier.wait()
        raise ValueError("failed")

    def count_rows():
        barrier.wait()
        results.append(spark.range(3).count())

    with pytest.raises(ValueError, match="failed"):
        run_concurrently(spark, fail, count_rows)
    assert results == [3]
