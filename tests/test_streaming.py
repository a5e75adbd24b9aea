"""Tests for streaming jobs: late data and recovery from failures between write and checkpoint."""

import uuid
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from chainlake.analytics.events import LISTED, PURCHASED
from chainlake.functions.dates import DAY
from chainlake.session import overridden
from chainlake.sources.tables import SCHEMAS
from chainlake.storage.batches import BatchTable
from chainlake.storage.versioned import VersionedTable
from chainlake.streaming import ingest, monitors, sessions
from chainlake.streaming.feeds import read_file_stream
from chainlake.streaming.job import ROCKSDB_STATE_CONF
from chainlake.streaming.memory import BatchStateStore
from tests.builders import (
    NOON,
    make_event,
    create_df,
    to_utc_datetime,
    to_log_line,
    node,
    optional,
    make_payload,
    make_text_payload,
)
from tests.support import rows, stopped_at


@pytest.fixture(autouse=True)
def state_as_on_a_cluster(spark):
    with overridden(spark, ROCKSDB_STATE_CONF):
        yield


class Inbox:
    def __init__(self, spark, folder, table="raw_events"):
        self.spark = spark
        self.table = table
        self.folder = folder / table
        self.folder.mkdir()
        self.feed = read_file_stream(spark, str(self.folder), SCHEMAS[table])

    def put(self, *records):
        arrow_table = create_df(self.spark, records, self.table).toArrow()
        pq.write_table(arrow_table, self.folder / f"{uuid.uuid4().hex}.parquet")
        return self.feed


def run_and_read_output(job, *streams):
    job.start(*streams, availableNow=True).awaitTermination()
    return job.read()


def test_replaying_committed_batch_is_idempotent(spark, tmp_path):
    class TokenBalancesWithCommitHook(monitors.TokenBalances):
        def apply(self, updates, batch_id):
            super().apply(updates, batch_id)
            self.committed()

        def committed(self):
            pass

    source = Inbox(spark, tmp_path)
    job = TokenBalancesWithCommitHook(spark, str(tmp_path / "job"))
    credit = make_event("Coin.Credited", make_text_payload(amount="5", to="0xbob"))
    run_and_read_output(job, source.put(credit))
    with stopped_at(job, "committed"):
        run_and_read_output(job, source.put(credit))
    run_and_read_output(job, source.feed)
    assert rows(run_and_read_output(job, source.put(credit))) == [
        ("Coin", "bob", 15, 3, NOON)
    ]


def test_late_event_merges_sessions_and_deduplicates_transactions(spark, tmp_path):
    source = Inbox(spark, tmp_path)
    job = sessions.AccountSessions(spark, str(tmp_path / "job"))

    def process_batch(*events):
        stream_df = source.put(
            *(make_event(tx_id=tx, block_time=time) for tx, time in events)
        )
        return [row[1:] for row in rows(run_and_read_output(job, stream_df))]

    assert process_batch(("a", 100), ("a", 3_700), ("b", 5_501)) == [
        (100, 100, 1, 1),
        (3_700, 3_700, 1, 1),
        (5_501, 5_501, 1, 1),
    ]
    with stopped_at(VersionedTable, "upsert"):
        process_batch(("c", 1_900), ("a", 100))
    run_and_read_output(job, source.feed)
    assert process_batch(("c", -5)) == [(-5, 3_700, 5, 2), (5_501, 5_501, 1, 1)]


def test_schema_registry_logs_each_schema_change_once(spark, tmp_path):
    source = Inbox(spark, tmp_path)
    job = ingest.SchemaRegistry(spark, str(tmp_path / "job"))
    run_and_read_output(
        job, source.put(make_event("T", make_payload(n=optional(None))))
    )
    with stopped_at(VersionedTable, "upsert"):
        run_and_read_output(
            job, source.put(make_event("T", make_payload(n=node("Int32", "1"))))
        )
    run_and_read_output(job, source.feed)
    registry_df = run_and_read_output(
        job, source.put(make_event("T", make_payload(n=node("UInt8", "1"))))
    )
    assert rows(registry_df, "sql_type", "row_count") == [("INT4", 3)]
    assert rows(job.changes.read(), "batch_id", "old_type", "sql_type") == [
        (0, None, "VARCHAR(65535)"),
        (1, "VARCHAR(65535)", "INT4"),
    ]


def test_failure_between_event_and_quarantine_writes_creates_no_duplicates(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    _, line = to_log_line(make_event("T", make_text_payload(a="1")))
    # The last two lines are intentionally malformed.
    (tmp_path / "in" / "day.tsv").write_text(f"{line}\n{line}\n{line[:-1]}\n\n")
    stream_df = read_file_stream(spark, str(tmp_path / "in"), "line string", "text")
    job = ingest.FlattenLogs(spark, str(tmp_path / "job"))
    with stopped_at(BatchTable, "append", after_calls=1):
        run_and_read_output(job, stream_df)
    assert rows(run_and_read_output(job, stream_df), "field_values") == [(["1"],)] * 2
    assert rows(job.quarantine.read(), "reason") == [
        ("cell_count",),
        ("unreadable_payload",),
    ]


@pytest.mark.parametrize("lateness", [None, timedelta(hours=1)])
def test_extract_records_joins_late_transactions_and_ignores_redeliveries(
    spark, tmp_path, lateness
):
    record_source = Inbox(spark, tmp_path, "block_records")
    tx_source = Inbox(spark, tmp_path, "chain_transactions")
    headers_df = create_df(
        spark, [(1, "b", to_utc_datetime(NOON), 1, False)], "block_headers"
    )
    job = ingest.ExtractRecords(
        spark, str(tmp_path / "job"), headers_df, lateness=lateness
    )
    record = (
        "b",
        None,
        [(tx, "T", None) for tx in ("early", "late", None, "late")],
        None,
    )
    early_tx = ("early", "alice", "bank", None)
    late_tx = ("late", "bob", "bank", [])
    first_df = run_and_read_output(
        job, record_source.put(record), tx_source.put(early_tx)
    )
    assert rows(first_df, "event_pos", "proposer") == [(0, "alice")]
    second_df = run_and_read_output(
        job, record_source.put(record), tx_source.put(early_tx, late_tx, late_tx)
    )
    assert rows(second_df, "event_pos", "proposer") == [
        (0, "alice"),
        (1, "bob"),
        (3, "bob"),
    ]


def test_hot_key_is_deduplicated_in_state_and_joined_across_batches(spark, tmp_path):
    source = Inbox(spark, tmp_path)
    job = monitors.ListingSales(spark, str(tmp_path / "job"))

    def make_events(event_type, time, tx="t"):
        return [
            make_event(
                event_type, make_text_payload(id="hot"), block_time=time, tx_id=tx
            )
        ] * 50

    run_and_read_output(
        job, source.put(*make_events(PURCHASED, DAY), *make_events(LISTED, DAY))
    )
    with stopped_at(BatchTable, "append"):
        run_and_read_output(
            job,
            source.put(
                *make_events(LISTED, 0),
                *make_events(LISTED, -1),
                *make_events(PURCHASED, DAY),
            ),
        )
    run_and_read_output(job, source.feed)
    sales_df = run_and_read_output(
        job, source.put(*make_events(PURCHASED, 2 * DAY, "u"), *make_events(LISTED, 0))
    )
    assert rows(sales_df, "listed_time", "sale_tx_id") == [
        (0, "t"),
        (DAY, "t"),
        (DAY, "u"),
    ]
    assert job.memory.before(3).count() == 5


def test_state_store_compacts_batches_into_fewer_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("chainlake.streaming.memory._MERGE_FACTOR", 3)
    state_store = BatchStateStore(spark, str(tmp_path), "n bigint")
    for batch_id in range(10):
        state_store.add(
            spark.range(batch_id, batch_id + 1, numPartitions=1).toDF("n"), batch_id
        )
    assert rows(state_store.before(8)) == [(n,) for n in range(8)]
    assert rows(state_store.before(10)) == [(n,) for n in range(10)]
    assert (
        len({uri.rpartition("/")[0] for uri in state_store.before(10).inputFiles()})
        == 2
    )


def test_burst_threshold_is_configurable(spark, tmp_path):
    job = monitors.ProposerBursts(spark, str(tmp_path / "job"), threshold=2)
    events = [
        make_event(tx_id=tx, block_time=time)
        for tx, time in [("a", 0), ("a", 1), ("b", 3_599)]
    ]
    assert rows(run_and_read_output(job, Inbox(spark, tmp_path).put(*events))) == [
        ("alice", 0, 2)
    ]


@pytest.mark.parametrize(
    "kind", [monitors.HourlyEventCounts, monitors.ProposerBursts, monitors.ListingSales]
)
def test_watermark_evicts_old_state_and_drops_late_rows(spark, tmp_path, kind):
    def make_trade_events(listing_id, day_offset):
        overrides = {
            "body": make_text_payload(id=listing_id),
            "block_time": NOON + day_offset * DAY,
        }
        purchases = [
            make_event(PURCHASED, tx_id=listing_id + suffix, **overrides)
            for suffix in "12"
        ]
        return [make_event(LISTED, **overrides), *purchases]

    source = Inbox(spark, tmp_path)
    job = kind(spark, str(tmp_path / "job"), lateness=timedelta(2))
    run_and_read_output(job, source.put(*make_trade_events("old", 0)))
    query = job.start(source.put(*make_trade_events("new", 10)), availableNow=True)
    query.awaitTermination()
    state_evicted = [
        operator.numRowsRemoved > 0 for operator in query.lastProgress.stateOperators
    ]
    assert state_evicted == ([True] if kind is monitors.HourlyEventCounts else [])
    rows_before = rows(job.read())
    assert (
        rows_before
        and rows(
            run_and_read_output(job, source.put(*make_trade_events("too late", 1)))
        )
        == rows_before
    )


def test_unmatched_record_expires_after_allowed_lateness(spark, tmp_path):
    record_source = Inbox(spark, tmp_path, "block_records")
    tx_source = Inbox(spark, tmp_path, "chain_transactions")
    blocks = [
        (height, block_id, to_utc_datetime(NOON), 1, True)
        for height, block_id in enumerate("ab")
    ]
    headers_df = create_df(spark, blocks, "block_headers")
    job = ingest.ExtractRecords(
        spark, f"{tmp_path}/job", headers_df, lateness=timedelta(seconds=0.01)
    )

    def process_batch(block_id, record_tx_id, incoming_tx_id):
        record = (block_id, NOON, [(record_tx_id, "T", None)], None)
        streams = record_source.put(record), tx_source.put(
            (incoming_tx_id, "alice", "bank", None)
        )
        return rows(run_and_read_output(job, *streams), "tx_id")

    assert process_batch("a", record_tx_id="slow", incoming_tx_id="other") == []
    assert process_batch("b", record_tx_id="prompt", incoming_tx_id="prompt") == [
        ("prompt",)
    ]
    assert process_batch("unknown", record_tx_id="other", incoming_tx_id="slow") == [
        ("prompt",)
    ]
