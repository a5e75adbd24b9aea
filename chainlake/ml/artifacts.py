"""Helpers for saving training run artifacts and choosing the holdout period."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.functions.dates import utc_date

HOLDOUT_DAYS = 7


def save_table(df: DataFrame, run_dir: str, table_name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table under ``run_dir`` and read it back."""
    df.write.parquet(f"{run_dir}/{table_name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{run_dir}/{table_name}")


def get_holdout_start(events_df: DataFrame) -> date:
    """Return the start of the last week of events. Only earlier days may be used for training."""
    (max_date,) = events_df.agg(utc_date(F.zeroifnull(F.max("block_time")))).first()
    return max_date - timedelta(days=HOLDOUT_DAYS - 1)
