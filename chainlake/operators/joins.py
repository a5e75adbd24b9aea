"""Join helpers for skewed keys and large, full-history tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.storage.frames import count_input_files
from chainlake.storage.scratch import ScratchDir

# Approximate number of rows from each side in one tile of a salted join.
TILE_SIDE = 1_000

# Maximum number of file paths in a pruning filter. Above this limit, all files are scanned.
MAX_PRUNING_FILES = 10_000


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``summary`` that was just aggregated by ``keys``.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides of the join
    come directly from a shuffle. An aggregate on the join keys shares the join's shuffle, which
    disables this optimization. Rebalancing the summary, the smaller side, re-enables it.
    """
    return df.join(summary.hint("rebalance"), list(keys), how)


def aggregate_joined(
    joined: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a join result by ``keys`` that include the join keys.

    A plain ``groupBy`` would reuse the join's partitioning, forcing a skewed key into one task.
    Grouping by a struct of the keys lets the join be split and shuffles only partial aggregates.
    """
    grouped = joined.groupBy(F.struct(*keys).alias("_keys")).agg(*aggregates)
    return grouped.select("_keys.*", *grouped.columns[1:])


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, salting skewed keys. Each side is read twice.

    AQE detects skew by input bytes, so it would leave a 10,000 x 10,000 row product in one task.
    This splits a skewed key's product into a grid of tiles, each with its own salted join key. Each
    left row is replicated across one grid row, and each right row across one grid column.
    """
    key_hash = F.xxhash64(*keys).alias("_key")
    grid_sizes = (scratch or ScratchDir(left.sparkSession)).hold(
        left.select(key_hash, F.lit(True).alias("is_left"))
        .union(right.select(key_hash, F.lit(False)))
        .groupBy("_key")
        .agg(
            F.ceil(F.count_if("is_left") / TILE_SIDE).alias("_rows"),
            F.ceil(F.count_if(~F.col("is_left")) / TILE_SIDE).alias("_columns"),
        )
        .filter("_rows * _columns > 1")
    )
    if grid_sizes.isEmpty():
        return left.join(right, list(keys))
    salted_keys = [*keys, "_row", "_column"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, salt_column: str, replica_column: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*df.columns), F.coalesce(f"{salt_column}s", F.lit(1)))
        replica_index = F.explode(
            F.sequence(F.lit(0), F.coalesce(f"{replica_column}s", F.lit(1)) - 1)
        )
        with_grid_sizes = df.select("*", key_hash).join(grid_sizes, "_key", "left")
        salted = with_grid_sizes.select(
            *df.columns, salt.alias(salt_column), replica_index.alias(replica_column)
        )
        return salted.repartition(num_partitions, *salted_keys)

    joined = add_salt(left, "_row", "_column").join(
        add_salt(right, "_column", "_row"), salted_keys
    )
    return joined.drop("_row", "_column")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it has at most ``max_rows`` rows.

    Intended for rows of known width. The planner cannot estimate filter selectivity and would
    shuffle the other side before learning the actual size. Above the limit, no hint is added and
    the join remains a shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def prune_files_by_key(table: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Prune a large table to the files containing ``lookup_keys`` before joining on ``key``.

    Parquet statistics cannot prune random ids, but rows ingested together share the same files.
    Scanning only the key column finds those files, so the rest are never read in full.
    """
    if count_input_files(table) <= 1:
        return table
    try:
        file_path = table.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        # The table is not a plain file scan, so file metadata is unavailable.
        return table
    matching_files = (
        table.select(key, file_path)
        .join(lookup_keys, key, "left_semi")
        .drop(key)
        .distinct()
    )
    paths = [path for (path,) in matching_files.take(MAX_PRUNING_FILES + 1)]
    return (
        table.filter(file_path.isin(paths))
        if len(paths) <= MAX_PRUNING_FILES
        else table
    )
