"""Tests that decoding a bucket uses bounded Python memory. The padded records are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest

from chainlake.queries import chain as chain_queries
from chainlake.queries import jobs
from chainlake.session import overridden
from chainlake.sources import cbor
from chainlake.sources.objects import decode_objects
from tests.builders import (
    DAY_1,
    NOON,
    encode_cbor,
    to_utc_datetime,
    record,
    make_text_payload,
    tx_id,
    write_tables,
)
from tests.support import rows

MB = 1024 * 1024
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BLOCKS = 400
PADDED_RECORD = encode_cbor(
    record(NOON, [(1, "A.Noted", make_text_payload(note="x" * 40_000))])
)


@pytest.fixture(scope="module")
def bulky_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("bulky"),
        block_headers=[
            (n, f"{n:03}", to_utc_datetime(NOON), 1, True) for n in range(BLOCKS)
        ],
        block_objects=[
            (f"{n:03}.cbor", PADDED_RECORD, to_utc_datetime(NOON))
            for n in range(BLOCKS)
        ],
        chain_transactions=[(tx_id(1), "alice", "bank", [])],
    )


@pytest.fixture
def small_workers(spark, monkeypatch):
    """Fail any task whose decoder input or output batch exceeds its size limit."""
    original_decode = cbor.decode_batches

    def enforce_size_limit(max_bytes, batches):
        for batch in batches:
            if batch.nbytes > max_bytes:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    def decode_with_limits(batches):
        return enforce_size_limit(
            2 * MB, original_decode(enforce_size_limit(11 * MB, batches))
        )

    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    monkeypatch.setattr(cbor, "decode_batches", decode_with_limits)


def test_decodes_large_batch_with_bounded_memory():
    batch = pa.record_batch({"content": [PADDED_RECORD] * BLOCKS})
    tracemalloc.start()
    try:
        decoded_count = sum(map(len, cbor.decode_batches(iter([batch]))))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert decoded_count == BLOCKS
    assert peak_bytes < 6 * MB


def test_preserves_rows_and_events_for_any_object_size():
    oversized_record = encode_cbor(record(NOON + 1, [(2, "B", "y" * MB)] * 3))
    contents = [PADDED_RECORD, None, oversized_record, b"", PADDED_RECORD[:-1]] * 3
    batch = pa.record_batch({"number": list(range(15)), "content": contents})
    decoded = pa.Table.from_batches(
        cbor.decode_batches(iter([batch, batch[:0]]))
    ).to_pydict()
    assert decoded["number"] == list(range(15))
    assert decoded["block_time"] == [NOON, None, NOON + 1, None, None] * 3
    assert [event["payload"] for event in decoded["events"][7]] == ["y" * MB + "\n"] * 3


def test_configured_batch_size_is_not_overridden(spark, chain):
    with overridden(spark, {ARROW_BATCH_BYTES_KEY: "3m"}):
        decode_objects(chain.objects)
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "3m"


def test_late_object_merge_respects_batch_limits(spark, bulky_dir, small_workers):
    assert rows(jobs.merge_late_objects(spark, bulky_dir)) == [(DAY_1, BLOCKS, 0, 0, 0)]


def test_reconciliation_respects_batch_limits(spark, bulky_dir, small_workers):
    reconciliation_df = chain_queries.extraction_reconciliation(spark, bulky_dir)
    assert rows(reconciliation_df) == [
        (DAY_1, BLOCKS, 0, 0, 0, 0, BLOCKS, BLOCKS, BLOCKS, BLOCKS)
    ]


def test_daily_run_respects_batch_limits(spark, bulky_dir, small_workers):
    report_df = jobs.run_days_end_to_end(spark, bulky_dir)
    assert rows(report_df) == [(DAY_1, "A.Noted", "a_noted", BLOCKS, 8, BLOCKS, True)]


def test_block_summary_respects_batch_limits(spark, bulky_dir, small_workers):
    summary_df = chain_queries.decode_block_records(spark, bulky_dir)
    assert rows(summary_df) == [(f"{n:03}", NOON, 1, None) for n in range(BLOCKS)]
