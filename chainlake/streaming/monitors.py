"""Streaming jobs that compute counts, balances and alerts from raw events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.analytics import events as typed
from chainlake.functions.dates import DAY, HOUR, epoch_seconds, floor_to, utc_date
from chainlake.functions.payload import is_readable
from chainlake.operators.joins import tiled_join
from chainlake.storage.scratch import ScratchDir
from chainlake.streaming.job import AppendJob, UpsertJob, with_event_time
from chainlake.streaming.memory import (
    BatchStateStore,
    drop_late_rows,
    build_time_range_filter,
)

_QUARTER_HOUR = HOUR // 4


class HourlyEventCounts(UpsertJob):
    """Count events, unreadable payloads and late-arriving events per event type and hour."""

    schema = (
        "event_type string, hour_start bigint, event_count bigint, unreadable_count bigint, "
        "late_count bigint"
    )
    key = ("event_type", "hour_start")

    def __init__(
        self, spark: SparkSession, root: str, lateness: timedelta | None = None
    ) -> None:
        super().__init__(spark, root)
        self._lateness = lateness

    def updates(self, events: DataFrame) -> DataFrame:
        flagged_events = events.withColumn("readable", is_readable()).drop("payload")
        return (
            with_event_time(
                flagged_events,
                "time",
                F.timestamp_seconds("block_time"),
                self._lateness,
            )
            .groupBy("event_type", F.window("time", "1 hour"))
            .agg(
                F.count("*").alias("event_count"),
                F.count_if(~F.col("readable")).alias("unreadable_count"),
                F.count_if(F.col("file_date") > utc_date()).alias("late_count"),
            )
            .withColumn("hour_start", epoch_seconds("window.start"))
        )


class TokenBalances(UpsertJob):
    """Maintain a running balance per token and account, starting from 0."""

    schema = (
        "token string, account string, balance decimal(38,8), movement_count bigint, "
        "last_time bigint"
    )
    key = ("token", "account")

    def updates(self, events: DataFrame) -> DataFrame:
        return (
            typed.extract_account_movements(events)
            .groupBy(*self.key)
            .agg(
                typed.sum_amounts("change").alias("balance"),
                F.count("*").alias("movement_count"),
                F.max("block_time").alias("last_time"),
            )
        )


class ProposerBursts(UpsertJob):
    """Alert on accounts with at least ``threshold`` transactions in a one-hour sliding window.

    Windows slide by 15 minutes. The state holds one row per account, transaction and 15-minute
    bucket, and each batch recounts the windows it affects. A hot account's transactions are never
    collected into a set.
    """

    schema = "proposer string, window_start bigint, tx_count bigint"
    key = ("proposer", "window_start")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        threshold: int = 3,
        lateness: timedelta | None = None,
    ) -> None:
        super().__init__(spark, root)
        self._threshold = threshold
        self._lateness = lateness
        self.memory = BatchStateStore(
            spark, f"{root}/sent", "proposer string, tx_id string, quarter bigint"
        )

    def updates(self, events: DataFrame) -> DataFrame:
        return events.select(
            "proposer", "tx_id", floor_to("block_time", _QUARTER_HOUR).alias("quarter")
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        state = self.memory.before(batch_id)
        with ScratchDir(self.spark) as scratch:
            batch_txs = scratch.hold(updates.distinct())
            batch_txs = drop_late_rows(batch_txs, state, "quarter", self._lateness)
            time_filter = build_time_range_filter(
                batch_txs, "quarter", margin=HOUR - _QUARTER_HOUR
            )
            new_txs = self.memory.add_unseen(
                batch_txs, batch_id, batch_txs.columns, time_filter
            )
        window_starts = F.sequence(
            F.col("quarter") - (HOUR - _QUARTER_HOUR), "quarter", F.lit(_QUARTER_HOUR)
        )
        window_start = F.explode(window_starts).alias("window_start")
        counts = (
            state.filter(time_filter)
            .withColumn("is_new", F.lit(False))
            .union(new_txs.withColumn("is_new", F.lit(True)))
            .select("*", window_start)
            .groupBy(*self.key)
            .agg(
                F.countDistinct("tx_id").alias("tx_count"),
                F.max("is_new").alias("is_new"),
            )
        )
        alerts = counts.filter(F.col("is_new") & (F.col("tx_count") >= self._threshold))
        super().apply(alerts, batch_id)


class ListingSales(AppendJob):
    """Emit listings purchased within a day, regardless of which event arrives first.

    The state holds one row per distinct listing or purchase.
    """

    schema = (
        "listing_id string, listed_time bigint, sold_time bigint, sale_tx_id string, "
        "seconds_to_sell bigint"
    )

    def __init__(
        self, spark: SparkSession, root: str, lateness: timedelta | None = None
    ) -> None:
        super().__init__(spark, root)
        self._lateness = lateness
        state_schema = (
            "listing_id string, block_time bigint, is_sale boolean, sale_tx_id string"
        )
        self.memory = BatchStateStore(spark, f"{root}/market", state_schema)

    def arrivals(self, *streams: DataFrame) -> DataFrame:
        market_events = typed.extract_market_events(
            *streams, [typed.LISTED, typed.PURCHASED], ["listing_id"]
        )
        is_sale = F.col("event_type") == typed.PURCHASED
        sale_tx_id = F.when(is_sale, F.col("tx_id")).otherwise("").alias("sale_tx_id")
        valid_events = market_events.filter("listing_id IS NOT NULL")
        return valid_events.select(
            "listing_id", "block_time", is_sale.alias("is_sale"), sale_tx_id
        )

    def new_rows(
        self, batch_df: DataFrame, batch_id: int, scratch: ScratchDir
    ) -> DataFrame:
        state = self.memory.before(batch_id)
        batch_df = drop_late_rows(batch_df, state, "block_time", self._lateness)
        time_filter = build_time_range_filter(batch_df, "block_time", margin=DAY)
        new_events = self.memory.add_unseen(
            batch_df, batch_id, batch_df.columns, time_filter
        )
        stored_events = state.filter(time_filter).join(
            new_events.select("listing_id"), "listing_id", "left_semi"
        )
        events = new_events.withColumn("is_new", F.lit(True)).union(
            stored_events.withColumn("is_new", F.lit(False))
        )
        # Including `sale_day` in the join key limits a reused listing ID to matches in a two-day
        # range. Including `new_sale` ensures that stored listings only match new purchases.
        day = floor_to("block_time", DAY)
        purchases = events.filter("is_sale").select(
            "listing_id",
            day.alias("sale_day"),
            F.col("is_new").alias("new_sale"),
            F.col("block_time").alias("sold_time"),
            "sale_tx_id",
        )
        listings = events.filter("NOT is_sale").select(
            "listing_id",
            F.explode(F.array(day, day + DAY)).alias("sale_day"),
            F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("is_new")))).alias(
                "new_sale"
            ),
            F.col("block_time").alias("listed_time"),
        )
        return (
            tiled_join(
                purchases, listings, ["listing_id", "sale_day", "new_sale"], scratch
            )
            .withColumn("seconds_to_sell", F.col("sold_time") - F.col("listed_time"))
            .filter(F.col("seconds_to_sell").between(0, DAY))
        )
