"""Tests for the shuffle and storage footprint of a daily run. The high-volume day is synthetic."""

import gzip
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from chainlake.plans import archive, daily, extract
from chainlake.session import overridden
from chainlake.sources.tables import ChainSource
from chainlake.storage.scratch import ScratchDir
from tests.builders import (
    DAY_1,
    DAY_2,
    NOON,
    encode_cbor,
    to_utc_datetime,
    record,
    tx_id,
    write_tables,
)
from tests.small_chain import EXPECTED_EVENTS, SOLD_PAYLOAD
from tests.support import data_files, rows

CODEC_KEY = "spark.sql.parquet.compression.codec"
NUM_SALES = 500


@pytest.fixture
def busy_chain(spark, tmp_path):
    content = encode_cbor(record(NOON, [(1, "A.Shop.Sold", SOLD_PAYLOAD)] * NUM_SALES))
    source_dir = write_tables(
        tmp_path / "chain",
        block_headers=[(0, "busy", to_utc_datetime(NOON), 1, True)],
        block_objects=[("busy.cbor", content, to_utc_datetime(NOON))],
        chain_transactions=[(tx_id(1), "alice", "bank", [])],
    )
    return ChainSource.read(spark, source_dir)


def get_compression_codecs(table):
    footers = map(pq.read_metadata, data_files(table.path))
    return {footer.row_group(0).column(0).compression for footer in footers}


def test_working_log_and_archive_are_compressed_without_data_loss(
    spark, lake, busy_chain
):
    line = f"busy\t{tx_id(1)}\talice\tbank\t\t{NOON}\tA.Shop.Sold\t{SOLD_PAYLOAD}\n".encode()
    with patch.object(ScratchDir, "release"):
        daily.run_days(lake, busy_chain, [str(DAY_1)], release_log=True)
    (working_log,) = lake.working_logs()
    for table in (working_log, lake.archive):
        compressed = b"".join(path.read_bytes() for path in data_files(table.path))
        assert len(compressed) < len(line) * NUM_SALES / 5
        assert gzip.decompress(compressed) == line * NUM_SALES
    assert (
        sum(path.read_text().count("\n") for path in data_files(lake.exports.path))
        == NUM_SALES
    )
    assert get_compression_codecs(lake.event_store) == {"ZSTD"}
    assert spark.conf.get(CODEC_KEY, None) is None


def test_user_configured_codec_is_not_overridden(spark, lake, busy_chain):
    with overridden(spark, {CODEC_KEY: "snappy"}):
        daily.run_days(lake, busy_chain, [str(DAY_1)])
    assert get_compression_codecs(lake.event_store) == {"SNAPPY"}


def test_compressed_and_uncompressed_partitions_are_restored_together(lake, chain):
    extract.extract_days(lake, chain, [str(DAY_2)])
    archive.archive_days(lake, [DAY_2])
    daily.run_days(lake, chain, [str(DAY_1)], release_log=True)
    assert {path.suffix for path in data_files(lake.archive.path)} == {".gz", ".txt"}
    archive.restore_days(lake, [DAY_1, DAY_2])
    assert rows(extract.read_logged_events(lake)) == EXPECTED_EVENTS
    assert {path.suffix for path in data_files(lake.raw_logs.path)} == {".txt"}


def test_payloads_are_joined_to_transactions_once_without_broadcast(
    lake, chain, capsys
):
    def with_explain(func):
        def wrapper(*args):
            if "payload" in args[-1].columns:
                args[-1].explain()
            return func(*args)

        return wrapper

    with (
        patch.object(ScratchDir, "hold", with_explain(ScratchDir.hold)),
        patch.object(extract, "format_lines", with_explain(extract.format_lines)),
    ):
        manifest = extract.extract_days(lake, chain, [str(DAY_1), str(DAY_2)])
    plans = capsys.readouterr().out
    assert plans.count("Join ") == 1
    assert "Broadcast" not in plans
    assert rows(manifest, "file_date", "line_count") == [(DAY_1, 6), (DAY_2, 1)]
