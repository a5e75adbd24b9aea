"""Contract usage reports. These read only the event envelope, never the payload.

Each window partition has at most one row per day and event type, regardless of event volume.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions.dates import utc_date
from chainlake.functions.names import contract, event_name
from chainlake.operators.overlap import compute_set_overlaps
from chainlake.storage.scratch import materialize

_ROLLUP_COLUMNS = ("event_date", "contract", "event_name")


def extract_contract_usage(events: DataFrame) -> DataFrame:
    """Select the ``event_date``, ``contract`` and ``proposer`` of each event."""
    return events.select(
        utc_date().alias("event_date"), contract().alias("contract"), "proposer"
    )


def compute_daily_volume(events: DataFrame) -> DataFrame:
    """Compute and materialize ``event_count`` per contract and day, omitting days with no events."""
    by_type = events.groupBy("event_type", utc_date().alias("event_date")).count()
    by_contract = by_type.groupBy(contract().alias("contract"), "event_date")
    return materialize(by_contract.agg(F.sum("count").alias("event_count")))


def fill_missing_dates(
    volume: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Zero-fill each contract's daily volume from ``start_date`` to ``end_date``, inclusive."""
    dates = F.explode(F.sequence(start_date, end_date)).alias("event_date")
    date_spine = volume.select("contract").distinct().select("contract", dates)
    return date_spine.join(volume, ["contract", "event_date"], "left").fillna(
        0, "event_count"
    )


def volume_rollup(events: DataFrame) -> DataFrame:
    """Roll up event, distinct transaction and distinct proposer counts by day, contract and name.

    A standard rollup with two distinct counts would shuffle every row twelve times. Instead, the
    rows of each transaction and proposer are sorted by the rollup columns and tagged with the first
    level at which they differ from the previous row. A row is a first occurrence at that level and
    all deeper ones, so the distinct counts reduce to sums.
    """
    members = F.explode(F.create_map(F.lit(True), "tx_id", F.lit(False), "proposer"))
    member_counts = (
        events.select("block_time", "event_type", members.alias("is_tx", "member"))
        .groupBy("is_tx", "member", utc_date().alias("event_date"), "event_type")
        .count()
        .withColumns({"contract": contract(), "event_name": event_name()})
    )
    window = Window.partitionBy("is_tx", "member").orderBy(*_ROLLUP_COLUMNS)
    change_depth = F.when(F.lag("event_date").over(window).isNull(), 0)
    for depth, column in enumerate(_ROLLUP_COLUMNS, start=1):
        change_depth = change_depth.when(
            F.lag(column).over(window) != F.col(column), depth
        )
    partial_counts = (
        member_counts.withColumn(
            "new_from", change_depth.otherwise(len(_ROLLUP_COLUMNS) + 1)
        )
        .groupBy(*_ROLLUP_COLUMNS, "is_tx", "new_from")
        .agg(F.count("*").alias("members"), F.sum("count").alias("events"))
        .withColumn("depth", F.explode(F.lit(list(range(len(_ROLLUP_COLUMNS) + 1)))))
    )
    group_keys = (
        F.when(F.col("depth") > i, F.col(name)).alias(name)
        for i, name in enumerate(_ROLLUP_COLUMNS)
    )
    return partial_counts.groupBy("depth", *group_keys).agg(
        F.expr("sum(events) FILTER (WHERE is_tx)").alias("event_count"),
        F.expr("sum(members) FILTER (WHERE is_tx AND new_from <= depth)").alias(
            "tx_count"
        ),
        F.expr("sum(members) FILTER (WHERE NOT is_tx AND new_from <= depth)").alias(
            "proposer_count"
        ),
    )


def top_contracts(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top contracts by proposer count, with their share of its proposers."""
    usage = materialize(
        extract_contract_usage(events)
        .groupBy("event_date", "contract", "proposer")
        .count()
    )
    contract_counts = usage.groupBy("event_date", "contract").agg(
        F.count("*").alias("proposer_count"), F.sum("count").alias("event_count")
    )
    daily_totals = usage.groupBy("event_date").agg(
        F.countDistinct("proposer").alias("proposers")
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc("proposer_count"), F.desc("event_count"), "contract"
    )
    return (
        contract_counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(daily_totals, "event_date")
        .withColumn("reach", F.col("proposer_count") / F.col("proposers"))
        .select(
            "event_date", "place", "contract", "proposer_count", "event_count", "reach"
        )
    )


def volume_anomalies(events: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Compute each contract's daily volume z-score against prior days. Missing days count as 0."""
    volume = compute_daily_volume(events)
    start_date, end_date = (
        volume.agg(agg_fn("event_date")).scalar() for agg_fn in (F.min, F.max)
    )
    filled_volume = fill_missing_dates(volume, start_date, end_date)
    window = (
        Window.partitionBy("contract")
        .orderBy("event_date")
        .rowsBetween(-lookback_days, -1)
    )
    return (
        filled_volume.select(
            "*",
            F.avg("event_count").over(window).alias("baseline"),
            F.stddev_samp("event_count").over(window).alias("spread"),
            F.count("*").over(window).alias("history"),
        )
        .filter(F.col("history") == lookback_days)
        .withColumn(
            "z_score", F.try_divide(F.col("event_count") - F.col("baseline"), "spread")
        )
        .drop("history")
    )


def get_contract_audiences(usage: DataFrame) -> DataFrame:
    """Materialize the distinct pairs of contract (``owner``) and proposer (``member``)."""
    return materialize(
        usage.selectExpr("contract AS owner", "proposer AS member").distinct()
    )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Compute shared accounts, Jaccard similarity and lift for contract pairs with common users."""
    audiences = get_contract_audiences(extract_contract_usage(events))
    total_accounts = audiences.agg(F.countDistinct("member")).scalar()
    return compute_set_overlaps(audiences).select(
        F.col("owner_a").alias("contract_a"),
        F.col("owner_b").alias("contract_b"),
        F.col("shared").alias("shared_accounts"),
        "jaccard",
        (F.col("shared").cast("double") * total_accounts / F.col("size_product")).alias(
            "lift"
        ),
    )


def frequent_event_sets(
    events: DataFrame, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Mine frequent itemsets of two or more event types with FP-Growth.

    An itemset must meet ``min_support`` and occur in at least two transactions. Baskets contain
    only distinct, individually frequent types, so their size does not depend on the number of
    events in a transaction.
    """
    tx_event_types = materialize(events.select("tx_id", "event_type").distinct())
    tx_count = tx_event_types.select("tx_id").distinct().count()
    min_count = max(2, math.ceil(tx_count * min_support))
    frequent_types = (
        tx_event_types.groupBy("event_type").count().filter(F.col("count") >= min_count)
    )
    baskets = materialize(
        tx_event_types.join(materialize(frequent_types), "event_type", "left_semi")
        .groupBy("tx_id")
        .agg(F.collect_list("event_type").alias("items"))
        .filter(F.size("items") > 1)
        .select("items")
    )
    # Subtract 0.5 so floating-point rounding cannot change the minimum count.
    basket_support = (min_count - 0.5) / max(baskets.count(), min_count)
    itemsets = FPGrowth(minSupport=basket_support).fit(baskets).freqItemsets
    return itemsets.filter((F.size("items") > 1) & (F.col("freq") >= min_count)).select(
        F.array_join(F.sort_array("items"), ",").alias("event_types"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("tx_count"),
        (F.col("freq") / max(tx_count, 1)).alias("support"),
    )
