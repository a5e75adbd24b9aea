"""Tests that compare sketches and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal
from random import Random

import pytest

from chainlake.analytics import sketches
from chainlake.quality.samples import sample_per_type
from tests.builders import (
    NOON,
    make_event,
    create_df,
    node,
    make_payload,
    make_text_payload,
)
from tests.support import rows


def test_account_estimates_are_within_tolerance_and_ignore_duplicates_and_order(spark):
    days = [0, 1, 2, 6, 7, 20]
    events_df = spark.range(30_000).selectExpr(
        "id", f"explode(array{tuple(days)}) AS day"
    )
    events_df = events_df.selectExpr(
        "string(id + 10000 * day) AS proposer",
        "'C.E' AS event_type",
        "86400L * day AS block_time",
    )

    def estimate_accounts(df):
        estimates_df = sketches.active_account_estimates(sketches.account_sketches(df))
        return [row[3:] for row in rows(estimates_df)]

    def count_distinct_accounts(first_day, last_day):
        return len(
            {
                n + 10_000 * d
                for d in days
                if first_day <= d <= last_day
                for n in range(30_000)
            }
        )

    estimates = estimate_accounts(events_df.coalesce(1))
    for day, estimate in zip(days, estimates, strict=True):
        assert estimate == pytest.approx(
            (
                30_000,
                count_distinct_accounts(day - 6, day),
                count_distinct_accounts(0, day),
            ),
            rel=0.03,
        )
    assert estimate_accounts(events_df.union(events_df).repartition(5)) == estimates


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark):
    rng = Random(3)
    amounts = {
        "Usual": [
            Decimal(int(rng.lognormvariate(18, 3)) % 10**15) / 10**8
            for _ in range(20_000)
        ],
        "BeyondDoubles": [10**12 - Decimal(n) / 10**8 for n in range(1, 2_000)],
        "Single": [Decimal(0)],
    }
    events = [
        make_event(f"{token}.Credited", make_text_payload(amount=f"{amount:f}"))
        for token, values in amounts.items()
        for amount in values
    ]
    actual = rows(
        sketches.amount_quantiles(create_df(spark, events, "raw_events").repartition(4))
    )
    assert [row[0] for row in actual] == sorted(amounts)
    for token, _, count, *estimates in actual:
        values = sorted(amounts[token])
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.001) * count + 1
                and upper_rank >= (quantile - 0.001) * count - 1
            )


def test_finds_frequent_addresses_when_cardinality_exceeds_sketch_capacity(spark):
    address_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 480 = 1 THEN 'frequent'
                      WHEN id % 1050 = 2 THEN 'rare' ELSE string(id) END"""
    template = make_payload(to=node("Address", "@"), note=node("String", "no address"))
    events_df = spark.range(0, 120_000, numPartitions=3).selectExpr(
        f"replace('{template}', '@', {address_expr}) AS payload", "0L AS block_time"
    )
    assert rows(sketches.frequent_addresses(events_df)) == [
        ("frequent", pytest.approx(250, abs=36), 120_000),
        ("hot", pytest.approx(40_000, abs=36), 120_000),
    ]


def test_stratified_sample_has_exact_sizes_and_is_independent_of_partitioning(spark):
    payload = make_text_payload(a="1")
    events = [make_event("Many", payload, tx_id=str(n)) for n in range(90)]
    events += (
        [make_event("Copies", payload)] * 50
        + [make_event("Few", payload)] * 2
        + [make_event("Few", make_payload())]
    )
    events_df = create_df(spark, events, "raw_events")
    sample = rows(sample_per_type(events_df))
    sizes = Counter(row[:2] for row in sample)
    assert sizes == {("Many", 90): 20, ("Copies", 50): 20, ("Few", 2): 2}
    assert len({row for row in sample if row[0] == "Many"}) == 20
    assert rows(sample_per_type(events_df.repartition(7))) == sample
    assert rows(sample_per_type(events_df, seed=1)) != sample


def test_duplicate_and_unique_rows_are_sampled_with_equal_probability(spark):
    block_times = [NOON] * 15 + list(range(15))
    events = [
        make_event(f"T{n}", make_text_payload(a="1"), block_time=t, tx_id=str(n))
        for n in range(400)
        for t in block_times
    ]
    sample = rows(
        sample_per_type(create_df(spark, events, "raw_events"), size=6), "block_time"
    )
    counts = Counter(block_time for (block_time,) in sample)
    assert counts.pop(NOON) == pytest.approx(1_200, abs=80)
    assert list(counts.values()) == pytest.approx([80] * 15, abs=30)
