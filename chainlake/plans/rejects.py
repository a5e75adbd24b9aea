"""Combine the rejected records from a lake's jobs into one table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.plans.lake import Lake
from chainlake.storage.frames import conform_to_schema, create_empty_df

_SCHEMA = (
    "file_date date, stage string, reason string, height bigint, block_id string, tx_id string, "
    "field_name string, detail string"
)


def read_all_rejects(lake: Lake, days: Sequence[date] | None = None) -> DataFrame:
    """Return all rejects with their stage, reason, available IDs and offending text."""
    tables_by_stage = {
        "extract": lake.extraction_rejects,
        "quarantine": lake.quarantine,
        "load": lake.cast_rejects,
        "register": lake.stray_definitions,
        "copy": lake.warehouse_rejects,
    }
    column_renames = {
        "line": "detail",
        "field_value": "detail",
        "text": "detail",
        "column_name": "field_name",
    }
    rejects = create_empty_df(lake.spark, _SCHEMA)
    for stage, table in tables_by_stage.items():
        stage_rejects = (
            table.read(days)
            .withColumnsRenamed(column_renames)
            .withColumn("stage", F.lit(stage))
        )
        rejects = rejects.unionByName(stage_rejects, allowMissingColumns=True)
    return conform_to_schema(rejects, _SCHEMA)
