"""Dense subgraphs stored as lists of senders and receivers instead of explicit edges.

In a *biclique*, every sender has an edge to every receiver, as when one transaction moves the same
amount between thousands of accounts. Expanding it would produce a quadratic number of edges. The
classes here let the graph algorithms compute exact results from its two vertex sets alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.operators.joins import join_summary, tiled_join
from chainlake.storage.scratch import materialize

# Groups with more rows than this on both sides are stored as bicliques, which bounds join fan-out.
MAX_PAIRED_SIDE = 32

_CLASS_COLUMNS = ["src_class", "dst_class"]


@dataclass(frozen=True)
class Bicliques:
    """The ``(crowd, src)`` and ``(crowd, dst)`` rows of groups too large to expand into edges.

    The ``crowd`` column is the biclique id. Bicliques may share edges, which is harmless for
    traversal; use :class:`EdgeBlocks` when edges must be counted.
    """

    senders: DataFrame
    receivers: DataFrame

    def both_ways(self) -> Bicliques:
        """Return these bicliques together with a reversed copy of each."""
        senders = self.senders.select("crowd", "src")
        receivers = self.receivers.select("crowd", "dst")
        reversed_id = F.bitwise_not("crowd")
        return Bicliques(
            senders.union(receivers.select(reversed_id, "dst")),
            receivers.union(senders.select(reversed_id, "src")),
        )

    def entered_by(self, frontier: DataFrame) -> DataFrame:
        """Return the receivers reachable from the ``(src, arrival)`` rows of ``frontier``.

        Each receiver row gets the earliest ``arrival`` among its biclique's senders.
        """
        arrivals = self.senders.join(frontier, "src").groupBy("crowd")
        earliest = arrivals.agg(F.min("arrival").alias("arrival"))
        return join_summary(self.receivers, earliest, ["crowd"])


def build_edges_and_bicliques(
    senders: DataFrame, receivers: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Bicliques | None]:
    """Group by ``keys`` and return edges for the small groups and bicliques for any large ones.

    Both inputs are read several times and should be materialized.
    """
    keys, bicliques = list(keys), None
    large_groups = materialize(
        senders.unionByName(receivers, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.least(F.count("src"), F.count("dst")).alias("smaller_side"))
        .filter(F.col("smaller_side") > MAX_PAIRED_SIDE)
        .select(*keys, F.monotonically_increasing_id().alias("crowd"))
    )
    if not large_groups.isEmpty():
        sides = (
            side.join(large_groups, keys).drop(*keys) for side in (senders, receivers)
        )
        bicliques = Bicliques(*map(materialize, sides))
        senders = senders.join(large_groups, keys, "left_anti")
    return senders.join(receivers, keys).filter("src != dst").drop(*keys), bicliques


def _assign_vertex_classes(side: DataFrame, end: str) -> tuple[DataFrame, DataFrame]:
    """Return each vertex's class (a 128-bit hash of its biclique ids) and each biclique's classes."""
    memberships = side.selectExpr("crowd", f"{end} AS vertex").distinct()
    digest = F.concat_ws(
        ":", *(F.hex(F.bit_xor(F.xxhash64("crowd", F.lit(seed)))) for seed in (0, 1))
    )
    members = materialize(
        memberships.groupBy("vertex").agg(digest.alias(f"{end}_class"))
    )
    return members, materialize(
        memberships.join(members, "vertex").drop("vertex").distinct()
    )


@dataclass(frozen=True)
class EdgeBlocks:
    """Biclique edges partitioned into disjoint blocks, so that each edge is counted once.

    Vertices that are senders in the same bicliques share a ``src_class``, and receivers in the same
    bicliques share a ``dst_class``. Each row of ``links`` connects two classes and represents all
    edges between their ``members``. The ``loops`` column flags members with a self-loop, meaning
    that their own two classes are linked.
    """

    members: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, bicliques: Bicliques) -> EdgeBlocks:
        """Partition bicliques into blocks. A non-overlapping biclique becomes a single link."""
        senders, src_classes = _assign_vertex_classes(bicliques.senders, "src")
        receivers, dst_classes = _assign_vertex_classes(bicliques.receivers, "dst")
        links = materialize(
            tiled_join(src_classes, dst_classes, ["crowd"])
            .select(*_CLASS_COLUMNS)
            .distinct()
        )
        loop_flags = links.withColumn("loops", F.lit(True))
        members = senders.join(receivers, "vertex", "full").join(
            loop_flags, _CLASS_COLUMNS, "left"
        )
        return cls(materialize(members), links)

    def reversed(self) -> EdgeBlocks:
        """Return these blocks with every edge reversed."""
        swap = {"src_class": F.col("dst_class"), "dst_class": F.col("src_class")}
        return EdgeBlocks(self.members.withColumns(swap), self.links.withColumns(swap))

    def uncovered(self, edges: DataFrame) -> DataFrame:
        """Return the ``edges`` that are not covered by any block."""
        for end in ("src", "dst"):
            classes = self.members.selectExpr(f"vertex AS {end}", f"{end}_class")
            edges = edges.join(classes, end, "left")
        return edges.join(self.links, _CLASS_COLUMNS, "left_anti").select("src", "dst")

    def class_totals(self, values: DataFrame, *keys: str) -> DataFrame:
        """Sum the ``value`` of every linked source ``vertex`` by ``dst_class`` and ``keys``."""
        total = F.sum("value").alias("value")
        src_totals = (
            values.join(self.members, "vertex").groupBy("src_class", *keys).agg(total)
        )
        # The join can have a large fan-out, so the small input must not determine the parallelism.
        repartitioned = src_totals.repartition(
            values.sparkSession.sparkContext.defaultParallelism
        )
        return (
            repartitioned.join(self.links, "src_class")
            .groupBy("dst_class", *keys)
            .agg(total)
        )

    def deliver(self, values: DataFrame) -> DataFrame:
        """Return ``(vertex, value)`` rows that sum to the ``values`` of each vertex's senders.

        A self-loop is cancelled out by an extra row with the vertex's own value negated.
        """
        received = join_summary(self.members, self.class_totals(values), ["dst_class"])
        self_loop_values = values.join(
            self.members.filter("loops"), "vertex", "left_semi"
        )
        return received.select("vertex", "value").union(
            self_loop_values.selectExpr("vertex", "-value")
        )
