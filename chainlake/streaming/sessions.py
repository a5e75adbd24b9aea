"""Sessionize account activity, with no limit on how late events can arrive.

Time is bucketed into slots the length of the session gap, so all of an account's events in one
slot belong to the same session. Events are pre-aggregated by account and slot before being merged
with the stored sessions, which bounds the work for a hot account at 48 rows a day.

Distinct transactions are counted without keeping a set per session. The state holds one row per
distinct account, transaction and slot (stored under ``sightings``), and a changed session is
recounted from the state rows in its slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.functions.dates import floor_to
from chainlake.storage.scratch import ScratchDir
from chainlake.streaming.job import UpsertJob
from chainlake.streaming.memory import BatchStateStore, build_time_range_filter

SESSION_GAP = 1_800


class AccountSessions(UpsertJob):
    """Maintain a table of sessions. A late event may extend a session or merge two sessions."""

    schema = (
        "proposer string, session_start bigint, session_end bigint, event_count bigint, "
        "tx_count bigint"
    )
    key = ("proposer", "session_start")

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        state_schema = "proposer string, tx_id string, slot bigint"
        self.memory = BatchStateStore(spark, f"{root}/sightings", state_schema)

    def updates(self, events: DataFrame) -> DataFrame:
        slot = floor_to("block_time", SESSION_GAP).alias("slot")
        return events.select("proposer", "tx_id", slot, "block_time")

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        with ScratchDir(self.spark) as scratch:
            batch_df = scratch.hold(updates)
            min_slot, max_slot = (
                batch_df.agg(F.min("slot"), F.max("slot")).fillna(0).first()
            )
            dedup_key = ["proposer", "tx_id", "slot"]
            time_filter = F.col("slot").between(min_slot, max_slot)
            self.memory.add_unseen(
                batch_df.select(dedup_key), batch_id, dedup_key, time_filter
            )
            slots = batch_df.groupBy("proposer", "slot").agg(
                F.min("block_time").alias("session_start"),
                F.max("block_time").alias("session_end"),
                F.count("*").alias("event_count"),
            )
            is_merge_candidate = F.col("session_end") >= min_slot - SESSION_GAP
            stored_sessions = (
                self.table.read()
                .filter(is_merge_candidate)
                .join(slots, "proposer", "left_semi")
            )
            merged = scratch.hold(_merge_sessions(stored_sessions, slots))
            replaced_keys = merged.select(
                "proposer", F.explode("replaces").alias("session_start")
            )
            self.table.upsert(
                self._with_tx_counts(merged, batch_id), replaced_keys, batch_id
            )

    def _with_tx_counts(self, sessions: DataFrame, batch_id: int) -> DataFrame:
        first_slot = floor_to("session_start", SESSION_GAP)
        slots = F.sequence(first_slot, "session_end", F.lit(SESSION_GAP))
        session_slots = sessions.drop("replaces").withColumn("slot", F.explode(slots))
        return (
            self.memory.before(batch_id + 1)
            .filter(build_time_range_filter(session_slots, "slot"))
            .join(session_slots, ["proposer", "slot"])
            .groupBy(*self.key, "session_end", "event_count")
            .agg(F.countDistinct("tx_id").alias("tx_count"))
        )


def _merge_sessions(stored_sessions: DataFrame, slots: DataFrame) -> DataFrame:
    """Return new or changed sessions, each with the start times of the sessions it replaces."""
    proposer_window = Window.partitionBy("proposer").orderBy("session_start", "slot")
    max_prev_end = F.max("session_end").over(
        proposer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_stored = F.col("slot").isNull()
    return (
        stored_sessions.unionByName(slots, allowMissingColumns=True)
        .withColumn("after_gap", F.col("session_start") - max_prev_end > SESSION_GAP)
        .withColumn("session", F.count_if("after_gap").over(proposer_window))
        .groupBy("proposer", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            F.collect_list(F.when(is_stored, F.col("session_start"))).alias("replaces"),
            F.bool_and(is_stored).alias("untouched"),
        )
        .filter("NOT untouched")
    )
