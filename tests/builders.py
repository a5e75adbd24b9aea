"""Builders for small test inputs. All accounts, IDs and malformed payloads are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainlake.functions.dates import utc_midnight_seconds
from chainlake.sources.tables import EVENT_COLUMNS, SCHEMAS

DAY_1 = date(2024, 3, 1)
DAY_2 = date(2024, 3, 2)
DAY_3 = date(2024, 3, 3)
NOON = utc_midnight_seconds(DAY_1) + 12 * 3600

Row = Mapping[str, Any] | tuple[Any, ...]


def node(tag: str, value: Any) -> dict[str, Any]:
    """Build a payload node from a type tag and a value."""
    return {"type": tag, "value": value}


def optional(inner: Any) -> dict[str, Any]:
    """Wrap a node or None in an ``Optional`` node."""
    return node("Optional", inner)


def make_payload(*entries: tuple[Any, Any], **extra_fields: Any) -> str:
    """Build a compact JSON payload from ``(name, node)`` pairs, followed by the keyword fields."""
    fields = [
        {"name": name, "value": value}
        for name, value in (*entries, *extra_fields.items())
    ]
    document = node("Event", {"id": "made.Up", "fields": fields})
    return json.dumps(document, separators=(",", ":"), ensure_ascii=False)


def restyled(text: str) -> str:
    """Reserialize JSON with different whitespace, escaping and key order."""
    return json.dumps(
        json.loads(text, object_pairs_hook=lambda pairs: dict(reversed(pairs)))
    )


def make_text_payload(**values: str | None) -> str:
    """Build a payload of string fields, encoding None as an empty ``Optional``."""
    nodes = (
        optional(None) if text is None else node("String", text)
        for text in values.values()
    )
    return make_payload(*zip(values, nodes))


def make_event(
    event_type: str = "A.1.Shop.Sold", body: str | None = None, **overrides: Any
) -> dict:
    """Build a raw event, using defaults for any columns not in ``overrides``."""
    defaults = {
        "block_id": "b1",
        "tx_id": "t1",
        "proposer": "alice",
        "payer": "alice",
        "authorizers": None,
        "block_time": NOON,
        "file_date": DAY_1,
    }
    return defaults | {"event_type": event_type, "payload": body} | overrides


def to_log_line(event: Mapping[str, Any]) -> tuple[date, str]:
    """Convert a raw event to a ``(file_date, line)`` row."""
    fields = ("" if event[name] is None else str(event[name]) for name in EVENT_COLUMNS)
    return event["file_date"], "\t".join(fields)


def to_utc_datetime(seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime.fromtimestamp(seconds, timezone.utc)


def encode_cbor(value: Any) -> bytes:
    """Encode None, booleans, integers, bytes, strings, lists and dicts as CBOR."""

    def encode_header(major_type: int, size: int) -> bytes:
        if size < 24:
            return bytes([major_type << 5 | size])
        power = next(power for power in range(4) if size < 1 << (8 << power))
        return bytes([major_type << 5 | 24 + power]) + size.to_bytes(1 << power, "big")

    if value is None or isinstance(value, bool):
        return encode_header(7, {False: 20, True: 21, None: 22}[value])
    if isinstance(value, int):
        return encode_header(0, value) if value >= 0 else encode_header(1, -1 - value)
    if isinstance(value, bytes):
        return encode_header(2, len(value)) + value
    if isinstance(value, str):
        return encode_header(3, len(value.encode())) + value.encode()
    if isinstance(value, list):
        return encode_header(4, len(value)) + b"".join(map(encode_cbor, value))
    return encode_header(5, len(value)) + b"".join(
        encode_cbor(k) + encode_cbor(v) for k, v in value.items()
    )


def tx_id(tx_number: int) -> str:
    """Format an integer as a 64-character hexadecimal transaction ID."""
    return f"{tx_number:064x}"


def record(
    seconds: float, events: Iterable[tuple[int, str, str | None]] | None
) -> dict[str, Any]:
    """Build an execution record from ``(transaction number, event type, payload)`` tuples."""
    event_records = events and [
        {
            "Type": event_type,
            "TransactionID": bytes.fromhex(tx_id(tx_number)),
            "Payload": None if body is None else f"{body}\n".encode(),
        }
        for tx_number, event_type, body in events
    ]
    return {
        "Block": {"Header": {"Timestamp": to_utc_datetime(seconds).isoformat()}},
        "Events": event_records,
    }


def _to_arrow_table(rows: Iterable[Row], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, rows: Iterable[Row], schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is a DDL string or input table name."""
    return spark.createDataFrame(_to_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_tables(folder: Path, **tables: Iterable[Row]) -> str:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)
