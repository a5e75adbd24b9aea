"""Tests for archiving, backfills, repair, compaction and item owner upserts."""

import zlib
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chainlake.plans import archive, backfill, compaction, owners, repair, restore
from chainlake.queries import jobs
from chainlake.sources.tables import read_table
from chainlake.storage.daily import DailyTable
from chainlake.storage.progress import ProgressTracker
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    NOON,
    make_event,
    create_df,
    make_payload,
    make_text_payload,
)
from tests.support import data_files, rows, stopped_at


def test_manifest_matches_python_reference(spark, awkward_dir):
    lines_by_day = defaultdict(list)
    for day, line in read_table(spark, awkward_dir, "log_lines").collect():
        lines_by_day[day].append(line.encode())
    assert rows(jobs.archive_daily_logs(spark, awkward_dir)) == [
        (
            day,
            len(lines),
            sum(len(line) + 1 for line in lines),
            sum(map(zlib.crc32, lines)),
        )
        for day, lines in sorted(lines_by_day.items())
    ]


def test_archive_preserves_leading_byte_order_mark(spark, lake):
    lines = [
        (DAY_1, "\ufeffa"),
        (DAY_1, "\ufeff\ufeff"),
        (DAY_1, "b"),
        (DAY_2, "\ufeff"),
    ]
    archive.archive_lines(lake, create_df(spark, lines, "log_lines").coalesce(1))
    assert rows(lake.archive.read()) == sorted(lines)
    assert rows(lake.manifests.read([DAY_2])) == [
        (DAY_2, 1, 4, zlib.crc32(b"\xef\xbb\xbf"))
    ]


def test_restore_rebuilds_only_partitions_that_differ_from_archive(spark, lake):
    raw_table = lake.raw_events
    flat_table = lake.flat_events
    payloads = [
        make_text_payload(a=None, b="1"),
        make_text_payload(a=None, b="1"),
        make_payload(),
    ]
    events = [
        make_event("T", payload, file_date=day)
        for day in (DAY_1, DAY_2, DAY_3)
        for payload in payloads
    ]
    raw_table.replace(create_df(spark, events, "raw_events"))
    restore.publish_flat(raw_table, flat_table)
    expected_rows = rows(flat_table.read())
    untouched_files = data_files(f"{flat_table.path}/file_date={DAY_1}")
    corrupted_df = flat_table.read([DAY_2]).withColumn(
        "field_values", F.reverse("field_values")
    )
    flat_table.replace(corrupted_df.union(flat_table.read([DAY_3]).distinct()))
    assert rows(restore.restore_published(raw_table, flat_table)) == [
        (DAY_1, 0, 0, False, 2),
        (DAY_2, 2, 2, True, 2),
        (DAY_3, 1, 0, True, 2),
    ]
    assert rows(flat_table.read()) == expected_rows and all(
        path.exists() for path in untouched_files
    )
    assert (
        restore.restore_published(raw_table, flat_table).filter("is_restored").isEmpty()
    )


def test_staged_log_is_deleted_only_after_archive_verification(spark, lake):
    class DeduplicatingTable(DailyTable):
        def replace(self, df, days=None):
            super().replace(df.distinct(), days)

    def find_staged_logs():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*/raw_logs"))

    lines_df = create_df(spark, [(DAY_1, "a"), (DAY_1, "a"), (DAY_2, "")], "log_lines")
    staged_before = find_staged_logs()
    archive.archive_lines(lake, lines_df)
    manifests = rows(lake.manifests.read())
    archive.archive_lines(lake, lines_df)
    assert (rows(lake.archive.read()), find_staged_logs()) == (
        rows(lines_df),
        staged_before,
    )
    lake.archive = DeduplicatingTable(**vars(lake.archive))
    with pytest.raises(archive.VerificationError, match=f"on {DAY_1}$"):
        archive.archive_lines(lake, lines_df)
    assert len(find_staged_logs() - staged_before) == 1
    assert rows(lake.manifests.read()) == manifests


def test_log_restore_requires_intact_archive(spark, lake):
    lines_df = create_df(spark, [(DAY_1, "a"), (DAY_1, "a"), (DAY_2, "b")], "log_lines")
    archive.archive_lines(lake, lines_df)
    lake.archive.replace(create_df(spark, [(DAY_2, "c")], "log_lines"))
    for day in (DAY_2, DAY_3):
        with pytest.raises(archive.VerificationError, match=str(day)):
            archive.restore_days(lake, [DAY_1, day])
    archive.archive_days(lake, [DAY_1])
    archive.restore_days(lake, [DAY_1])
    assert rows(lake.raw_logs.read()) == [(DAY_1, "a")] * 2


def test_backfill_skips_completed_dates_and_overwrites_incomplete_dates(spark, lake):
    payloads = [
        make_text_payload(a="1"),
        make_text_payload(a="1"),
        make_payload(),
        None,
    ]
    events = [
        make_event("T", payload, file_date=day)
        for day in (DAY_1, DAY_2, DAY_3)
        for payload in payloads
    ]
    events_df = create_df(spark, events, "raw_events")
    with stopped_at(ProgressTracker, "record", after_calls=1):
        backfill.backfill(lake, events_df, DAY_1, DAY_3, days_per_step=1)
    assert lake.backfill_events.days() == [DAY_1, DAY_2]
    assert backfill.backfill(lake, events_df, DAY_1, DAY_3) == [DAY_2, DAY_3]
    assert backfill.backfill(lake, events_df, DAY_1, DAY_3) == []
    report = rows(backfill.build_backfill_report(lake))
    assert report == [(day, 4, 2, 1, 1, 1) for day in (DAY_1, DAY_2, DAY_3)]


def test_repair_preserves_all_rows_and_resolves_duplicate_block_dates(
    spark, lake, awkward_dir
):
    events_df = read_table(spark, awkward_dir, "raw_events")
    repair.repair_archive(lake, events_df)
    repaired_df = lake.repaired_archive.read().drop("event_date")
    assert rows(repaired_df.unionByName(lake.refiled_rows.read())) == rows(events_df)
    assert repair.find_duplicate_block_dates(repaired_df).isEmpty()


def test_compaction_preserves_rows_and_keeps_old_files_if_interrupted(spark, tmp_path):
    event_archive = compaction.EventArchive(spark, str(tmp_path))
    batch_df = create_df(
        spark, [make_event(body="é"), make_event(body="é"), make_event()], "raw_events"
    ).coalesce(1)
    for _ in range(4):
        event_archive.append(batch_df)
    event_archive.append(
        batch_df.withColumn("block_time", F.col("block_time") + 86_400)
    )
    expected_rows = rows(event_archive.read())
    files_df = event_archive.data_files()
    with stopped_at(compaction, "verify_copy"):
        event_archive.compact()
    assert rows(event_archive.data_files()) == rows(files_df)
    event_archive.compact(
        target_bytes=2 * files_df.filter(F.col("event_date") == DAY_1).first().length
    )
    assert rows(event_archive.report(files_df)) == [
        (DAY_1, 12, 1, 16, 4, 2),
        (DAY_2, 3, 1, 4, 1, 1),
    ]
    event_archive.compact()
    assert rows(event_archive.report(files_df), "files_after") == [(1,), (1,)]
    assert rows(event_archive.read()) == expected_rows
    assert len(event_archive.retired_folders()) == 6


def test_late_and_replayed_files_do_not_overwrite_newer_owner(spark, lake):
    def make_received_event(item_id, owner, block_time, day):
        return make_event(
            "C.ItemReceived",
            make_text_payload(id=item_id, to=owner),
            block_time=block_time,
            file_date=day,
        )

    events = [
        make_received_event("1", "0xnew", NOON, DAY_1),
        make_received_event("1", "0xold", NOON - 1, DAY_2),
        make_received_event("2", None, NOON, DAY_1),
        make_received_event("2", "0xknown", NOON, DAY_2),
    ]
    for day in (DAY_1, DAY_2, DAY_1):
        owners.upsert_owners(lake, create_df(spark, events, "raw_events"), [day])
    current_owners = rows(lake.item_owners.read(), "item_id", "owner_account")
    assert current_owners == [("1", "new"), ("2", "known")]
