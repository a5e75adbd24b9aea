"""Helpers for joining results back to wide rows and partitioning large groups into tiles."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.operators.joins import broadcast_if_small
from chainlake.storage.scratch import ScratchDir

# Narrow numeric tables are broadcast up to this row count; larger ones are shuffled.
MAX_BROADCAST_ROWS = 1_000_000

# Key columns that identify a tile.
TILE_KEYS = ("group", "row_block", "column_block")


def small_side(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width rows if its row count is low."""
    return broadcast_if_small(df, MAX_BROADCAST_ROWS)


def update_from_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, updates: Mapping[str, Column]
) -> DataFrame:
    """Left join each row's ``key`` to the ``key`` column of ``lookup``, and add or replace columns.

    Expressions in ``updates`` can reference the input row as the struct ``row``, along with the
    ``lookup`` columns, which are null for unmatched rows. The struct avoids column name collisions.

    ``lookup`` is a materialized table with ``key`` and one array of small items. It is broadcast if
    the total item count is low. Otherwise ``df`` is shuffled and Spark splits skewed keys.
    """
    (array_col,) = lookup.drop("key").columns
    if (
        lookup.agg(F.zeroifnull(F.sum(F.size(array_col)))).first()[0]
        <= MAX_BROADCAST_ROWS
    ):
        lookup = F.broadcast(lookup)
    joined = df.select(F.struct("*").alias("row"), key.alias("key")).join(
        lookup, "key", "left"
    )
    updated = joined.select(
        "row", *(value.alias(name) for name, value in updates.items())
    )
    retained_cols = [
        name for name in df.columns if name.lower() not in updates or name in updates
    ]
    return updated.select(
        *(
            name if name in updates else F.col("row")[name].alias(name)
            for name in retained_cols
        ),
        *(name for name in updates if name not in retained_cols),
    )


def assign_to_tiles(members: DataFrame, id_col: str, scratch: ScratchDir) -> DataFrame:
    """Replicate the members of each ``group`` across tiles to bound the comparisons per task.

    ``load`` is the fraction of a block that a member occupies. An ``open`` member must be compared
    with all others in its group; pairs of non-open members can be skipped. Open and non-open
    members are hash-partitioned into separate blocks by ``id_col``, and a tile pairs an open block
    with itself or a later block. Each pair is compared in at most one tile per group. Group size is
    unlimited: larger groups produce more tiles.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("load")).otherwise(0))).cast("int")

    def hash_to_block(n_blocks: Column) -> Column:
        return F.pmod(F.xxhash64(id_col), n_blocks).cast("int")

    is_open = F.col("open")
    block_counts = members.groupBy("group").agg(
        count_blocks(is_open).alias("open_blocks"),
        count_blocks(~is_open).alias("other_blocks"),
    )
    n_open = F.col("open_blocks")
    n_other = F.col("other_blocks")
    block = F.col("block")
    paired_block = F.explode(
        F.sequence(F.lit(0), F.when(is_open, n_open + n_other).otherwise(n_open) - 1)
    )
    return (
        members.join(small_side(scratch.hold(block_counts.filter(n_open > 0))), "group")
        .withColumn(
            "block",
            F.when(is_open, hash_to_block(n_open)).otherwise(
                n_open + hash_to_block(n_other)
            ),
        )
        .withColumn("met", paired_block)
        .withColumns(
            {
                "row_block": F.least(block, "met"),
                "column_block": F.greatest(block, "met"),
            }
        )
        .drop("open", "load", "open_blocks", "other_blocks", "met")
    )


def split_tile_blocks(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the row indices of a tile's two blocks, and whether they are the same block."""
    block = tile["block"].to_numpy()
    row_block = tile["row_block"][0].as_py()
    col_block = tile["column_block"][0].as_py()
    return (
        np.flatnonzero(block == row_block),
        np.flatnonzero(block == col_block),
        row_block == col_block,
    )
