"""Tests for decoding CBOR execution records. The malformed records are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainlake.sources.cbor import decode_record
from tests.builders import encode_cbor, record

VALID_RECORD = record(100.75, [(1, "A.Ünï", "{}"), (1, "A.Ünï", "{}"), (2, "B", None)])
EVENT = VALID_RECORD["Events"][0]


def encode_record_with_timestamp(timestamp):
    return encode_cbor({"Block": {"Header": {"Timestamp": timestamp}}, "Events": None})


def test_preserves_event_order_and_duplicates():
    tx_id_1 = (1).to_bytes(32, "big")
    tx_id_2 = (2).to_bytes(32, "big")
    events = [
        (tx_id_1, "A.Ünï", "{}\n"),
        (tx_id_1, "A.Ünï", "{}\n"),
        (tx_id_2, "B", None),
    ]
    assert decode_record(encode_cbor(VALID_RECORD)) == (100, events)


def test_ignores_key_order_and_unknown_keys():
    unknown_fields = {7: [-3, True], "x" * 30: {b"k": 2**40}}
    extended = encode_cbor({**unknown_fields, **dict(reversed(VALID_RECORD.items()))})
    # Append a hand-encoded map entry with an array key and a tagged double value.
    extended = bytes([extended[0] + 1]) + extended[1:] + b"\x81\x01\xc1\xfb" + bytes(8)
    assert decode_record(extended) == decode_record(encode_cbor(VALID_RECORD))


def test_skips_deeply_nested_unknown_field():
    encoded = encode_cbor(VALID_RECORD)
    extended = (
        bytes([encoded[0] + 1])
        + encoded[1:]
        + b"\x61x"
        + b"\x81\xa1\x01\xc1" * 50_000
        + b"\x00"
    )
    assert decode_record(extended) == decode_record(encoded)


@pytest.mark.parametrize(
    ("text", "seconds"),
    [
        ("1970-01-02T00:00:00.999999999Z", 86_400),
        ("1970-01-01T05:30:00+05:30", 0),
        ("1970-01-01t00:00:00-01:00", 3_600),
        ("1969-12-31T23:59:59.5Z", -1),
    ],
)
def test_timestamps_are_floored_to_epoch_seconds(text, seconds):
    assert decode_record(encode_record_with_timestamp(text)) == (seconds, [])


@pytest.mark.parametrize(
    "data",
    [
        encode_record_with_timestamp("2024-02-30T00:00:00Z"),
        encode_record_with_timestamp("2024-02-03T00:00:00"),
        encode_record_with_timestamp("2024-02-03T00:00:00.0123456789Z"),
        encode_record_with_timestamp(1_700_000_000),
        encode_cbor(VALID_RECORD) + b"\0",
        encode_cbor([VALID_RECORD]),
        encode_cbor({"Block": VALID_RECORD["Block"]}),
        encode_cbor(VALID_RECORD | {"Events": {}}),
        encode_cbor(VALID_RECORD | {"Events": [None]}),
        encode_cbor(VALID_RECORD | {"Events": [EVENT | {"TransactionID": bytes(31)}]}),
        encode_cbor(VALID_RECORD | {"Events": [EVENT | {"Payload": b"\xff"}]}),
        encode_cbor(VALID_RECORD | {"Events": [EVENT | {"Payload": "text"}]}),
        b"\xbf" + encode_cbor(VALID_RECORD)[1:] + b"\xff",
        b"\x9b" + b"\xff" * 8,
        b"\x81" * 100_000,
    ],
    ids=lambda data: f"{len(data)} bytes",
)
def test_rejects_malformed_records(data):
    assert decode_record(data) is None


def test_rejects_record_truncated_at_any_offset():
    data = encode_cbor(VALID_RECORD)
    assert not any(decode_record(data[:size]) for size in range(len(data)))


@settings(database=None, deadline=None)
@given(st.integers(0, 250), st.binary(max_size=4))
def test_corrupt_input_never_raises(offset, replacement):
    data = encode_cbor(VALID_RECORD)
    decode_record(data[:offset] + replacement + data[offset + 1 :])
