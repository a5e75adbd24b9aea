"""Tests comparing ordered operators with pure Python references on skewed data."""

import math
from fractions import Fraction
from random import Random

import pytest

from chainlake.operators import ordered
from tests.builders import create_df
from tests.support import rows

pytestmark = pytest.mark.usefixtures("many_tasks")

SCHEMA = "k string, t int, v int"


def make_skewed_rows(seed, keys=("hot",) * 6 + ("a", "b", "z")):
    rng = Random(seed)
    return [
        (rng.choice(keys), t, rng.choice([None] * 40 + [1, 2, 5])) for t in range(300)
    ]


def test_window_measures_propagate_across_partitions_of_skewed_key(spark):
    data = make_skewed_rows(1, ("hot",) * 6 + ("a", "z", None))
    result = ordered.with_window_measures(
        create_df(spark, data, SCHEMA),
        ["k"],
        ["t"],
        total=ordered.sum_preceding("v"),
        last=ordered.last_preceding("v"),
        following=ordered.next_value("t"),
    )
    expected = []
    for key, time, _ in data:
        preceding_values = [
            v for k, t, v in data if k == key and t < time and v is not None
        ]
        following_times = [t for k, t, _ in data if k == key and t > time]
        expected.append(
            (
                time,
                sum(preceding_values),
                ([None] + preceding_values)[-1],
                (following_times + [None])[0],
            )
        )
    assert rows(result, "t", "total", "last", "following") == expected
    rows_per_file = [spark.read.parquet(path).count() for path in result.inputFiles()]
    assert max(rows_per_file) < len(data) / 4


def test_rows_are_numbered_without_partition_keys(spark):
    numbered = ordered.number_rows(
        create_df(spark, make_skewed_rows(2)[::-1], SCHEMA), [], ["t"], "number"
    )
    assert rows(numbered, "t", "number") == [(t, t) for t in range(300)]


def test_quantiles_are_exact(spark):
    data = [
        (key, time // 3 % 37, value) for key, time, value in make_skewed_rows(3)
    ] + [("a", None, 1)]
    quantiles = {"half": Fraction(1, 2), "top": Fraction(99, 100)}
    expected = []
    for key in sorted({k for k, _, _ in data}):
        values = sorted(t for k, t, _ in data if k == key and t is not None)
        expected.append(
            (key, *(values[math.ceil(q * len(values)) - 1] for q in quantiles.values()))
        )
    assert (
        rows(
            ordered.compute_exact_quantiles(
                create_df(spark, data, SCHEMA), ["k"], "t", quantiles
            )
        )
        == expected
    )


def test_as_of_join_matches_latest_row_and_breaks_ties_by_max_value(spark):
    right_rows = [
        (k, t // 50 * 50, v) for k, t, v in make_skewed_rows(4) if v is not None
    ]
    left_rows = [(k, t) for k, t, _ in make_skewed_rows(5)] * 2 + [("unquoted", 7)]
    joined = ordered.join_as_of(
        create_df(spark, left_rows, "k string, t int"),
        create_df(spark, right_rows, SCHEMA),
        ["k"],
        "t",
        "v",
    )

    def get_value_as_of(key, time):
        return max(
            ((t, v) for k, t, v in right_rows if k == key and t <= time),
            default=(0, None),
        )[1]

    assert rows(joined) == [
        (key, time, get_value_as_of(key, time)) for key, time in sorted(left_rows)
    ]
