"""Parse payloads into entries, fields and flat rows.

Parsing is always wrapped in a generator expression. In a plain projection the optimizer would
inline it into every filter on its result, parsing the payload again each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.functions.column_types import sql_type
from chainlake.functions.dates import utc_date
from chainlake.functions.payload import (
    is_compact,
    is_readable,
    deduplicate_entries,
    pack_values,
    payload_entries,
    payload_fields,
    payload_shape,
)
from chainlake.sources.logs import parse_lines

UNREADABLE_PAYLOAD = "unreadable_payload"

FLAT_COLUMNS = (
    "event_date",
    "block_time",
    "block_id",
    "tx_id",
    "proposer",
    "payer",
    "authorizers",
    "event_type",
)


def _parse_payloads(df: DataFrame, keep_nested: bool = False) -> DataFrame:
    return df.select(
        "*", F.explode(F.array(payload_entries(keep_nested))).alias("entries")
    )


def with_entries(events: DataFrame, keep_nested: bool = False) -> DataFrame:
    """Add ``event_date`` and the parsed ``entries``, which are null for unreadable payloads."""
    return _parse_payloads(events, keep_nested).withColumn("event_date", utc_date())


def filter_nonempty_entries(parsed: DataFrame) -> DataFrame:
    """Keep the parsed rows with at least one entry, even if all values are null."""
    return parsed.filter(F.size("entries") > 0)


def get_valid_events(events: DataFrame, keep_nested: bool = False) -> DataFrame:
    """Return events with a readable, non-empty payload, adding ``event_date`` and ``entries``."""
    return filter_nonempty_entries(with_entries(events, keep_nested))


def get_dropped_events(events: DataFrame) -> DataFrame:
    """Return the invalid events, whose ``entries`` are null (unreadable) or empty (no fields)."""
    return _parse_payloads(events.filter(~is_compact())).filter(
        "entries IS NULL OR size(entries) = 0"
    )


def aggregate_payload_shapes(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Group valid events by event type, ``keys`` and shape (the payload with values removed).

    Each row has ``entries``, ``row_count``, ``first_time`` and ``last_time``. Prefer this for schema
    analysis: identical shapes are aggregated map-side, and each is parsed only once.
    """
    shapes = events.groupBy("event_type", *keys, payload_shape().alias("payload")).agg(
        F.count("*").alias("row_count"),
        F.min("block_time").alias("first_time"),
        F.max("block_time").alias("last_time"),
    )
    return filter_nonempty_entries(_parse_payloads(shapes)).drop("payload")


def with_fields(events: DataFrame, **field_names: str) -> DataFrame:
    """Return valid events with a string column for each ``column="payload field"`` keyword."""
    return events.select("*", F.inline(payload_fields(field_names)))


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse log lines and their payloads. Invalid lines have a ``reason`` and no entries."""
    parsed_lines = parse_lines(lines)
    is_valid = F.col("reason").isNull()
    parsed_events = with_entries(
        parsed_lines.withColumns(
            {name: F.when(is_valid, F.col(name)) for name in ("payload", "block_time")}
        )
    )
    payload_error = F.when(F.col("entries").isNull(), UNREADABLE_PAYLOAD)
    return parsed_events.withColumn("reason", F.coalesce("reason", payload_error))


def with_reject_reason(lines: DataFrame) -> DataFrame:
    """Parse log lines and set the reject ``reason`` without extracting entries.

    Cheaper than :func:`parse_and_validate_lines` for jobs that pass payloads through unchanged.
    """
    payload_error = F.when(~is_readable(), UNREADABLE_PAYLOAD)
    return parse_lines(lines).withColumn("reason", F.coalesce("reason", payload_error))


def filter_invalid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation and should be quarantined."""
    return validated_lines.filter(F.col("reason").isNotNull())


def clear_valid_source_text(validated_lines: DataFrame) -> DataFrame:
    """Reduce storage size by dropping ``payload`` and keeping raw text only for invalid lines."""
    line = F.when(F.col("reason").isNotNull(), F.col("line"))
    return validated_lines.withColumn("line", line).drop("payload")


def flat_events(valid_events: DataFrame) -> DataFrame:
    """Select each event's envelope and values in payload order, including duplicate field names."""
    return valid_events.select(
        "file_date", *FLAT_COLUMNS, F.col("entries.value").alias("field_values")
    )


def to_legacy_flat_events(valid_events: DataFrame) -> DataFrame:
    """Convert events to the legacy flat format, with all values packed into one column."""
    return valid_events.select(*FLAT_COLUMNS, pack_values().alias("packed"))


def explode_entries(valid_events: DataFrame) -> DataFrame:
    """Return one row per entry with its tag, SQL type and value, including duplicate names."""
    event_columns = ["block_id", "tx_id", "event_type"]
    return valid_events.select(
        *event_columns, F.posexplode("entries").alias("field_pos", "entry")
    ).select(
        *event_columns,
        "field_pos",
        F.col("entry.name").alias("field_name"),
        F.col("entry.optional").alias("is_optional"),
        "entry.tag",
        sql_type("entry.tag").alias("sql_type"),
        F.col("entry.value").alias("field_value"),
    )


def explode_fields(valid_events: DataFrame, *columns: str) -> DataFrame:
    """Return one numbered row per field with ``columns``, keeping the last entry for each name."""
    return valid_events.select(
        *columns, F.posexplode(deduplicate_entries()).alias("field_no", "entry")
    ).select(
        *columns,
        "field_no",
        F.col("entry.name").alias("field_name"),
        F.col("entry.optional").alias("is_optional"),
        "entry.tag",
        F.col("entry.value").alias("field_value"),
    )
