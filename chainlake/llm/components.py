"""Connected components by alternating large-star and small-star.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Both steps
need only each node's minimum neighbour, which supports partial aggregation, so no task has to hold
all the neighbours of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chainlake.operators.joins import join_summary
from chainlake.storage.scratch import RollingScratch


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    """Add ``smallest``, the minimum lower-id neighbour of ``node_col``, or null if it has none."""
    min_neighbours = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )
    return join_summary(edges, min_neighbours, [node_col], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low").select(
        "high",
        F.coalesce("smallest", "low").alias("low"),
        F.col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    is_rewired = F.col("low") != F.col("smallest")
    return _with_min_neighbour(edges, "high").select(
        F.when(is_rewired, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("smallest").alias("low"),
        (F.col("moved") | is_rewired).alias("moved"),
    )


def find_component_roots(node_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node id in its connected component.

    ``node_pairs`` has two columns of node ids. Roots have no output row of their own. Duplicate
    edges, self-loops and edges with a null endpoint do not affect the result. Each iteration is
    checkpointed to the shared scratch directory.
    """
    edges = node_pairs.select(
        F.greatest(*node_pairs.columns).alias("high"),
        F.least(*node_pairs.columns).alias("low"),
    ).filter("high > low")
    scratch = RollingScratch()
    while True:
        progress = Observation()
        edges = scratch.hold(
            _small_star(_large_star(edges))
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
            .observe(progress, F.count_if("moved").alias("moved"))
            .drop("moved")
        )
        if not progress.get["moved"]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
