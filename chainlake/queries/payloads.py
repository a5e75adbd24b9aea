"""Queries that parse and flatten raw logs and event payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlake.functions import payload
from chainlake.operators import flatten
from chainlake.operators.nested import explode_nested_leaves
from chainlake.quality import fields, samples
from chainlake.queries.inputs import read_events, read_valid_events
from chainlake.sources.logs import parse_valid_lines
from chainlake.sources.tables import read_table


def scan_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid raw log lines into eight typed columns."""
    return parse_valid_lines(read_table(spark, data_dir, "log_lines"))


def drop_fieldless_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loadable archived events: those with a parseable payload and at least one field."""
    return read_events(spark, data_dir).filter(payload.is_valid_payload())


def project_flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid archived event's UTC date, envelope and list of values."""
    return flatten.flat_events(read_valid_events(spark, data_dir))


def pack_payload_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events in the legacy flat format, with all payload values in a single column."""
    return flatten.to_legacy_flat_events(read_valid_events(spark, data_dir))


def payload_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's field names and SQL types in payload order."""
    signature = payload.signature("entries.name", "entries.tag").alias("signature")
    return read_valid_events(spark, data_dir).select(
        "block_id", "tx_id", "event_type", signature
    )


def payload_field_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payload entry, with its unwrapped tag, SQL type and cleaned value."""
    return flatten.explode_entries(read_valid_events(spark, data_dir))


def nested_payload_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the booleans and nested values omitted from the flat tables into one row per leaf."""
    return explode_nested_leaves(read_events(spark, data_dir))


def profile_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, distinct count, value sizes and mode of each event table column."""
    return fields.profile_fields(read_valid_events(spark, data_dir))


def export_damage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns with values that the legacy export alters or the warehouse rejects."""
    return fields.find_export_issues(read_events(spark, data_dir))


def sample_events_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 20 events per event type."""
    return samples.sample_per_type(read_events(spark, data_dir))
