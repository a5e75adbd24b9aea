"""Tests for extracting raw events from blocks: daily, incremental and late-arriving objects."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from chainlake.operators import extraction
from chainlake.operators.records import explode_object_contents
from chainlake.plans import incremental, late_objects
from chainlake.plans.extract import extract_days, read_logged_events
from chainlake.queries import chain as chain_queries
from chainlake.queries import jobs
from chainlake.session import overridden
from chainlake.sources.objects import download_objects, read_bucket
from chainlake.sources.tables import EVENT_COLUMNS, RECORD_TABLES, read_tables
from chainlake.storage.progress import ProgressTracker
from chainlake.storage.versioned import VersionedTable
from tests.builders import DAY_1, DAY_2, create_df, tx_id
from tests.small_chain import EXPECTED_EVENTS, SOLD_PAYLOAD, START
from tests.support import data_dir, data_files, rows, stopped_at

DAYS = [DAY_1, DAY_2]


def test_raw_log_contains_all_matched_events_from_sealed_blocks(spark, chain_dir):
    assert rows(jobs.extract_daily_events(spark, chain_dir)) == EXPECTED_EVENTS


def test_log_is_identical_when_broadcast_limits_are_exceeded(
    spark, lake, chain, monkeypatch
):
    monkeypatch.setattr(extraction, "MAX_BROADCAST_HEADERS", 1)
    monkeypatch.setattr(extraction, "MAX_BROADCAST_TRANSACTIONS", 1)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        extract_days(lake, chain, map(str, DAYS))
    assert rows(read_logged_events(lake)) == EXPECTED_EVENTS


def test_rerun_overwrites_partition_even_with_empty_result(lake, chain):
    extract_days(lake, chain, map(str, DAYS))
    (log_file,) = data_files(f"{lake.raw_logs.path}/file_date={DAY_2}")
    assert log_file.read_text() == "\t".join(map(str, EXPECTED_EVENTS[-1][1:])) + "\n"
    unsealed_chain = replace(
        chain, headers=chain.headers.withColumn("sealed", F.lit(False))
    )
    extract_days(lake, unsealed_chain, [str(DAY_1)])
    assert rows(read_logged_events(lake)) == EXPECTED_EVENTS[-1:]
    assert lake.extraction_rejects.read().isEmpty()


def test_legacy_mode_drops_midnight_second_and_remainder_of_block(lake, chain):
    extract_days(lake, chain, map(str, DAYS), legacy=True)
    assert rows(read_logged_events(lake)) == [EXPECTED_EVENTS[0], *EXPECTED_EVENTS[2:4]]


@pytest.mark.parametrize(
    "text", ["2024-3-1", "20240301", "2024-02-30", "2024-03-01\n", "../x", ""]
)
def test_rejects_invalid_dates(lake, chain, text):
    with pytest.raises(ValueError):
        extract_days(lake, chain, [str(DAY_1), text])
    assert lake.raw_logs.days() == []


def test_extraction_rejects_include_all_failed_objects_and_lookups(spark, chain_dir):
    assert rows(jobs.extraction_rejects(spark, chain_dir)) == [
        (1, "gap", "missing_transaction", tx_id(9), 2),
        (3, "idle-absent", "missing_object", None, None),
        (5, "absent", "missing_object", None, None),
        (6, "unread", "unreadable_object", None, None),
        (7, "cut", "undecodable_record", None, None),
    ]


def test_reconciliation_covers_all_blocks_and_events(spark, chain_dir):
    assert rows(chain_queries.extraction_reconciliation(spark, chain_dir)) == [
        (DAY_1, 9, 2, 1, 2, 1, 3, 8, 6, 5),
        (DAY_2, 1, 0, 0, 0, 0, 1, 1, 1, 1),
    ]


def test_sample_bucket_event_counts_reconcile(spark):
    sample_dir = data_dir("sf0.01")
    daily_counts = chain_queries.extraction_reconciliation(spark, sample_dir).collect()
    logged_count = jobs.extract_daily_events(spark, sample_dir).count()
    (lost_count,) = (
        jobs.extraction_rejects(spark, sample_dir).agg(F.sum("lost_events")).first()
    )
    assert logged_count == sum(row.matched_events for row in daily_counts) > 0
    assert logged_count + lost_count == sum(row.decoded_events for row in daily_counts)


def test_objects_are_listed_with_their_status(spark, chain_dir):
    actual = rows(chain_queries.decode_block_objects(spark, chain_dir))
    null_event_fields = (None,) * 4
    assert [row for row in actual if row[1] != "event"] == [
        ("cut", "undecodable", None, *null_event_fields),
        ("quiet", "no_events", START + 30, *null_event_fields),
        ("unread", "unreadable", None, *null_event_fields),
    ]
    assert [row[2:] for row in actual if row[0] == "midnight"] == [
        (START, position, tx_id(1), "A.Shop.Sold", SOLD_PAYLOAD + "\n")
        for position in (0, 1)
    ]


def test_objects_are_summarized_with_their_transactions(spark, chain_dir):
    summary = rows(chain_queries.decode_block_records(spark, chain_dir))
    assert summary[:2] == [
        ("cut", None, None, "undecodable_record"),
        ("gap", START + 10, 4, None),
    ]
    identifiers_df = chain_queries.hex_identifiers(spark, chain_dir).filter(
        "block_id = 'gap'"
    )
    assert rows(identifiers_df, "tx_id") == [(tx_id(1),), (tx_id(2),), (tx_id(9),)]


def test_bucket_files_and_object_table_decode_identically(spark, chain, tmp_path):
    objects_df = chain.objects.filter("content IS NOT NULL")
    for name, content, _ in objects_df.collect():
        (tmp_path / name).write_bytes(content)
    assert rows(explode_object_contents(read_bucket(spark, str(tmp_path)))) == rows(
        explode_object_contents(objects_df)
    )


def test_empty_file_is_reported_as_undecodable_not_missing(spark, tmp_path):
    (tmp_path / "empty.cbor").touch()
    decoded_df = explode_object_contents(read_bucket(spark, str(tmp_path)))
    assert rows(decoded_df, "block_id", "status") == [("empty", "undecodable")]


def test_downloads_only_requested_objects(spark, tmp_path):
    bucket = tmp_path / "bucket"
    (bucket / "unreadable.cbor").mkdir(parents=True)
    for name in ("wanted", "unwanted", "../outside"):
        (bucket / f"{name}.cbor").write_bytes(name.encode())
    (bucket / "empty.cbor").touch()
    requested_ids = [
        (name,) for name in ("wanted", "empty", "unreadable", "absent", "../outside")
    ]
    downloaded_df = download_objects(
        create_df(spark, requested_ids, "block_id string"), bucket.as_uri()
    )
    assert rows(downloaded_df, "object_name", "content") == [
        ("empty.cbor", b""),
        ("unreadable.cbor", None),
        ("wanted.cbor", b"wanted"),
    ]


def test_invalid_bucket_raises_instead_of_reporting_missing_objects(chain, tmp_path):
    with pytest.raises(Exception, match="not a bucket or folder"):
        download_objects(chain.headers, str(tmp_path / "mistyped")).count()


def test_late_object_merge_is_idempotent_across_interruptions_and_reruns(lake, chain):
    late_objects.extract_on_time(lake, chain, DAYS)
    with stopped_at(VersionedTable, "replace"):
        late_objects.repair_pending(lake, chain)
    unaffected_row = (DAY_2, 1, 0, 0, 0)
    assert rows(late_objects.build_repair_report(lake, DAYS)) == [
        (DAY_1, 4, 0, 0, 3),
        unaffected_row,
    ]
    assert late_objects.refresh_logs(lake) == DAYS
    late_objects.repair_pending(lake, chain)
    late_objects.repair_pending(lake, chain)
    late_objects.extract_on_time(lake, chain, DAYS)
    assert rows(late_objects.build_repair_report(lake, DAYS)) == [
        (DAY_1, 4, 2, 2, 1),
        unaffected_row,
    ]
    assert late_objects.refresh_logs(lake) == [DAY_1]
    assert rows(read_logged_events(lake)) == EXPECTED_EVENTS
    assert (
        rows(late_objects.read_merged_events(lake), "file_date", *EVENT_COLUMNS)
        == EXPECTED_EVENTS
    )


def test_interruption_between_write_and_checkpoint_creates_no_duplicates(
    spark, lake, awkward_dir
):
    tables = read_tables(spark, awkward_dir, *RECORD_TABLES)
    assert incremental.extract_new_heights(lake, *tables, max_heights=10)
    count_before = incremental.read_checkpointed_events(lake).count()
    with stopped_at(ProgressTracker, "record"):
        incremental.extract_new_heights(lake, *tables, max_heights=20)
    assert incremental.read_checkpointed_events(lake).count() == count_before
    assert incremental.extract_new_heights(lake, *tables)
    assert not incremental.extract_new_heights(lake, *tables)
    expected_df = chain_queries.join_record_transactions(spark, awkward_dir).filter(
        F.col("tx_found") & (F.col("height") <= incremental.list_checkpoints(lake)[-1])
    )
    columns = ("height", "tx_id", "event_type")
    assert rows(incremental.read_checkpointed_events(lake), *columns) == rows(
        expected_df, *columns
    )
