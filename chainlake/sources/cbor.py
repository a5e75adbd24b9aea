"""Decode execution records from CBOR (RFC 8949, definite lengths only) with this layout::

    {"Block": {"Header": {"Timestamp": RFC 3339 text}},
     "Events": null or [{"Type": text, "TransactionID": 32 bytes, "Payload": UTF-8 bytes or null}]}

Keys may appear in any order, and unknown keys are ignored. This module is pickled by value and
runs on executors, so it must not import the rest of the package.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import Any

import pyarrow as pa

# Decoding copies its input several times, so cap the slice size. Larger objects are decoded alone.
SLICE_BYTES = 1024 * 1024

_BYTES, _TEXT, _ARRAY, _MAP, _TAG, _SIMPLE = range(2, 8)
_CBOR_NULL = 0xF6
_TIMESTAMP_PATTERN = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)[Tt](\d\d):(\d\d):([0-5]\d|60)(?:\.\d{1,9})?"
    r"(?:[Zz]|([+-])([01]\d|2[0-3]):([0-5]\d))",
    re.ASCII,
)
_EVENTS_TYPE = pa.list_(
    pa.struct(
        [("tx_id", pa.binary()), ("event_type", pa.string()), ("payload", pa.string())]
    )
)

# Fields to decode: dicts select map keys, lists describe array items, and None marks a scalar.
_RECORD_LAYOUT = {
    "Block": {"Header": {"Timestamp": None}},
    "Events": [{"Type": None, "TransactionID": None, "Payload": None}],
}

Event = tuple[bytes, str, str | None]


def _read_head(data: bytes, pos: int) -> tuple[int, int | None, int]:
    """Return an item's major type, size (None for null) and content offset, skipping any tags."""
    while True:
        initial_byte = data[pos]
        major_type = initial_byte >> 5
        size = initial_byte & 0x1F
        pos += 1
        if size >= 24:
            if size > 27 or (major_type == _SIMPLE and size == 24 and data[pos] < 32):
                raise ValueError("indefinite length or reserved encoding")
            end = pos + (1 << (size - 24))
            size = int.from_bytes(data[pos:end], "big")
            pos = end
        if major_type != _TAG:
            return major_type, None if initial_byte == _CBOR_NULL else size, pos


def _skip_item(data: bytes, pos: int) -> int:
    """Return an item's end offset without decoding it, using a counter to avoid recursion."""
    pending = 1
    while pending:
        major_type, size, pos = _read_head(data, pos)
        pending -= 1
        if major_type in (_BYTES, _TEXT):
            pos += size
        elif major_type in (_ARRAY, _MAP):
            pending += size if major_type == _ARRAY else 2 * size
    return pos


def _read_item(data: bytes, start: int, layout: Any = None) -> tuple[Any, int]:
    """Return an item and its end offset. Values not needed by ``layout`` decode as ``...``."""
    major_type, size, pos = _read_head(data, start)
    if major_type == _TEXT:
        return data[pos : pos + size].decode(), pos + size
    if major_type == _BYTES:
        return data[pos : pos + size], pos + size
    if major_type == _MAP and isinstance(layout, dict):
        fields = {}
        for _ in range(size):
            key_size = data[pos] - (_TEXT << 5)
            if 0 <= key_size < 24:
                # Fast path: nearly all keys are short strings, and inlining saves two calls.
                key = data[pos + 1 : pos + 1 + key_size].decode()
                pos = pos + 1 + key_size
            else:
                key, pos = _read_item(data, pos)
            if key in layout:
                fields[key], pos = _read_item(data, pos, layout[key])
            else:
                pos = _skip_item(data, pos)
        return fields, pos
    if major_type == _ARRAY and isinstance(layout, list):
        items = []
        for _ in range(size):
            value, pos = _read_item(data, pos, layout[0])
            items.append(value)
        return items, pos
    return (None if size is None else ...), _skip_item(data, start)


def _parse_epoch_seconds(text: str) -> int:
    match = _TIMESTAMP_PATTERN.fullmatch(text)
    if not match:
        raise ValueError("not an RFC 3339 timestamp")
    *datetime_parts, second, sign, offset_hours, offset_minutes = match.groups()
    local_seconds = int(
        datetime(*map(int, datetime_parts), tzinfo=timezone.utc).timestamp()
    ) + int(second)
    offset = int(offset_hours) * 3600 + int(offset_minutes) * 60 if sign else 0
    return local_seconds + offset if sign == "-" else local_seconds - offset


def _parse_event(item: dict[str, Any]) -> Event:
    tx_id = item["TransactionID"]
    event_type = item["Type"]
    payload = item["Payload"]
    if not (
        isinstance(tx_id, bytes) and len(tx_id) == 32 and isinstance(event_type, str)
    ):
        raise ValueError("not an event")
    return tx_id, event_type, None if payload is None else str(payload, "utf-8")


def decode_record(data: bytes) -> tuple[int, list[Event]] | None:
    """Return epoch seconds and events, or None if ``data`` is not exactly one valid record."""
    try:
        record, end = _read_item(data, 0, _RECORD_LAYOUT)
        events = [] if record["Events"] is None else record["Events"]
        if end != len(data) or not isinstance(events, list):
            return None
        return _parse_epoch_seconds(record["Block"]["Header"]["Timestamp"]), list(
            map(_parse_event, events)
        )
    except (LookupError, TypeError, ValueError):
        return None


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows <= 1 or batch.nbytes <= SLICE_BYTES:
            yield batch
        else:
            midpoint = batch.num_rows // 2
            yield from _split_batches([batch[:midpoint], batch[midpoint:]])


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``content`` with ``block_time`` and ``events``, both null for invalid records."""
    for batch in _split_batches(batches):
        contents = batch.column("content").to_pylist()
        records = [
            decode_record(content or b"") or (None, None) for content in contents
        ]
        yield (
            batch.drop_columns(["content"])
            .append_column(
                "block_time", pa.array([time for time, _ in records], pa.int64())
            )
            .append_column(
                "events", pa.array([events for _, events in records], _EVENTS_TYPE)
            )
        )
