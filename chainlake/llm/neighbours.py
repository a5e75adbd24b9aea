"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors do not
cause skew. Each task searches one tree for one query block, and the per-shard results are merged
for each query. Only the partition count for each vector width is broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.llm.joins import small_side
from chainlake.llm.tasks import ship_package_to_executors
from chainlake.llm.vantage_tree import TreeSearch, VantageTree
from chainlake.llm.vectors import as_matrix, filter_valid_vectors
from chainlake.storage.scratch import materialize

# A shard or query block starts at about VECTORS_PER_PARTITION rows. Every shard is paired with
# every block, so once there are TARGET_PARTITIONS, partitions grow in size rather than in number,
# up to the limits set by PARTITION_GROWTH_FACTOR and MAX_PARTITION_ELEMENTS.
VECTORS_PER_PARTITION = 8_192
TARGET_PARTITIONS = 16
PARTITION_GROWTH_FACTOR = 8
MAX_PARTITION_ELEMENTS = 4_000_000

VECTORS_PER_LEAF = 256
RELAXATION = 1.5

# Number of queries that a task runs through the tree in one batch.
_QUERY_BATCH_SIZE = 2_048


def _assign_partitions(
    vectors: DataFrame, partition_col: str, target_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the valid vectors with ``partition_col`` added, and the partition count per width."""
    valid_df = filter_valid_vectors(vectors)
    row_count = F.count("*")
    num_partitions = F.greatest(
        F.least(row_count / target_size, F.lit(TARGET_PARTITIONS)),
        row_count / (PARTITION_GROWTH_FACTOR * target_size),
        row_count * F.col("width") / MAX_PARTITION_ELEMENTS,
    )
    counts = small_side(
        materialize(
            valid_df.groupBy("width").agg(F.ceil(num_partitions).alias("parts"))
        )
    )
    partition_id = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    return (
        valid_df.join(counts, "width")
        .withColumn(partition_col, partition_id)
        .drop("parts"),
        counts,
    )


def _deduplicate_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted unique ids and the lexicographically smallest vector for each."""
    vectors = as_matrix(table["embedding"])
    order = np.lexsort(vectors.T[::-1])
    ids, first_indices = np.unique(table["vec_id"].to_numpy()[order], return_index=True)
    return ids, vectors[order[first_indices]]


def _search_tree(
    tree: VantageTree,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    relaxation: float,
) -> pa.Table:
    top_k = TreeSearch(tree, query_ids, queries, k, relaxation)
    rows, cols = np.nonzero(top_k.scores > -np.inf)
    columns = [query_ids[rows], top_k.ids[rows, cols], top_k.scores[rows, cols]]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def build_index(
    vectors: DataFrame,
    shard_vectors: int = VECTORS_PER_PARTITION,
    leaf_vectors: int = VECTORS_PER_LEAF,
) -> DataFrame:
    """Build an index with ``width``, ``shard`` and ``tree`` columns. Materialize it for reuse.

    Rows are skipped if their id is null, or their vector is null, zero or contains a null or
    non-finite component. Duplicate ids are indexed once, keeping the smallest vector.
    """
    ship_package_to_executors(vectors.sparkSession)

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        tree = VantageTree.build(*_deduplicate_by_id(shard), leaf_vectors)
        return shard.select(["width", "shard"])[:1].append_column(
            "tree", [[tree.to_bytes()]]
        )

    sharded_df, _ = _assign_partitions(vectors, "shard", shard_vectors)
    return sharded_df.groupBy("width", "shard").applyInArrow(
        build_shard_tree, "width int, shard long, tree binary"
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relaxation: float = RELAXATION,
    block_vectors: int = VECTORS_PER_PARTITION,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the inner product of the original vectors in double precision, and ties go to the
    smaller id. A ``relaxation`` of 1 is exact; a larger one prunes more and may miss neighbours.
    Queries are filtered and deduplicated like the indexed rows. A query matches only vectors of the
    same width, excluding its own id, and returns fewer than ``k`` rows if there are too few
    candidates. ``index`` should be materialized.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    ship_package_to_executors(index.sparkSession)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        ids, vectors = _deduplicate_by_id(block)
        tree = VantageTree.from_bytes(shard["tree"][0].as_py())
        split_points = range(_QUERY_BATCH_SIZE, len(ids), _QUERY_BATCH_SIZE)
        batches = zip(np.split(ids, split_points), np.split(vectors, split_points))
        return pa.concat_tables(
            _search_tree(tree, *batch, k, relaxation) for batch in batches
        )

    def replicate_to_partitions(
        df: DataFrame, counts: DataFrame, partition_col: str
    ) -> DataFrame:
        partition_ids = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        replicated_df = (
            df.join(counts, "width")
            .withColumn(partition_col, partition_ids)
            .drop("parts")
        )
        return replicated_df.toDF(*replicated_df.columns)

    blocks, block_counts = _assign_partitions(queries, "block", block_vectors)
    shard_counts = index.groupBy("width").agg((F.max("shard") + 1).alias("parts"))
    shard_counts = small_side(materialize(shard_counts))
    group_keys = ("width", "shard", "block")
    candidates_df = (
        replicate_to_partitions(index, block_counts, "block")
        .groupBy(*group_keys)
        .cogroup(
            replicate_to_partitions(blocks, shard_counts, "shard").groupBy(*group_keys)
        )
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = candidates_df.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, relaxation: float = RELAXATION
) -> DataFrame:
    """Run :func:`build_index` on ``vectors``, and :func:`search_index` for ``queries``."""
    return search_index(materialize(build_index(vectors)), queries, k, relaxation)


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours an approximate search found; 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    hits = exact_df.select(*join_keys).join(
        approx_df.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return hits.agg(F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))).first()[
        0
    ]
