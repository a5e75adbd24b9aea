"""Schemas and readers for the input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# The eight columns of a raw log line, in file order.
EVENT_COLUMNS = (
    "block_id",
    "tx_id",
    "proposer",
    "payer",
    "authorizers",
    "block_time",
    "event_type",
    "payload",
)

SCHEMAS = {
    "block_headers": (
        "height bigint, block_id string, block_ts timestamp, collection_count int, sealed boolean"
    ),
    "block_objects": "object_name string, content binary, uploaded_at timestamp",
    "block_records": (
        "block_id string, block_time bigint, "
        "events array<struct<tx_id: string, event_type: string, payload: binary>>, error string"
    ),
    "chain_transactions": "tx_id string, proposer string, payer string, authorizers array<string>",
    "log_lines": "file_date date, line string",
    "raw_events": (
        "block_id string, tx_id string, proposer string, payer string, authorizers string, "
        "block_time bigint, event_type string, payload string, file_date date"
    ),
    "account_labels": "address string, automated boolean",
    "registry_fields": "event_type string, field_name string, ordinal int, tag string",
    "ddl_lines": "file_date date, line string",
    "dataset_entries": (
        "dataset_id bigint, database_no int, schema_name string, table_name string, "
        "changed_at timestamp"
    ),
}

# Input tables for extraction when execution records are already decoded.
RECORD_TABLES = ("block_records", "block_headers", "chain_transactions")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


@dataclass(frozen=True)
class ChainSource:
    """Extraction inputs: block headers, execution objects and transactions.

    ``objects`` is either a DataFrame or the URI of a bucket to download objects from on demand.
    """

    headers: DataFrame
    objects: DataFrame | str
    transactions: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, bucket: str | None = None
    ) -> ChainSource:
        """Read the tables in ``data_dir``. If given, ``bucket`` replaces ``block_objects``."""
        return cls(
            read_table(spark, data_dir, "block_headers"),
            bucket or read_table(spark, data_dir, "block_objects"),
            read_table(spark, data_dir, "chain_transactions"),
        )
