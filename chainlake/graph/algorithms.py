"""Iterative graph algorithms on DataFrames of ``(src, dst)`` edges.

Each iteration uses only joins and partial aggregates, so a vertex's neighbours are never collected
in one task. State is checkpointed to the shared scratch directory so that it survives executor
loss. Algorithms that accept ``bicliques`` treat their implicit edges as part of the graph.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.graph.crowds import EdgeBlocks, Bicliques
from chainlake.operators.joins import join_summary
from chainlake.storage.scratch import RollingScratch, ScratchDir, materialize

EDGES_PER_SHARD = 1_000_000

# With random hashes, nearly every descent reaches a local minimum within this many steps.
_DESCENT_STEPS = 3


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )


@contextmanager
def _prepare_message_passing(
    edges: DataFrame, out_degrees: DataFrame
) -> Iterator[Callable[..., DataFrame]]:
    """Partition and cache the edges, and yield a function that joins vertex state to them.

    The edges are partitioned by source vertex, so each iteration shuffles only the state. To avoid
    skew, a high-degree vertex's edges are split into shards and its state is replicated to each.
    """
    num_shards = F.ceil(F.col("out_degree") / EDGES_PER_SHARD)
    partitioned_edges = (
        edges.join(out_degrees.selectExpr("vertex AS src", "out_degree"), "src")
        .withColumn("shard", F.pmod(F.xxhash64("dst"), num_shards))
        .selectExpr("src AS vertex", "shard", "dst")
        .repartition("vertex", "shard")
        .sortWithinPartitions("vertex", "shard")
        .persist()
    )

    def send_messages(state: DataFrame) -> DataFrame:
        senders = state.filter("out_degree > 0")
        replicated_state = senders.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
        )
        return partitioned_edges.join(replicated_state, ["vertex", "shard"])

    try:
        yield send_messages
    finally:
        partitioned_edges.unpersist()


def deduplicate_edges(
    edges: DataFrame, bicliques: Bicliques | None
) -> tuple[DataFrame, EdgeBlocks | None]:
    """Return materialized edges and edge blocks that together contain each edge exactly once."""
    edges = edges.select("src", "dst").distinct()
    if bicliques is None:
        return materialize(edges), None
    blocks = EdgeBlocks.of(bicliques)
    return materialize(blocks.uncovered(edges)), blocks


def compute_degrees(edges: DataFrame, blocks: EdgeBlocks | None = None) -> DataFrame:
    """Compute ``in_degree`` and ``out_degree`` per vertex from :func:`deduplicate_edges` output."""
    endpoints = edges.select(
        F.posexplode(F.array("dst", "src")).alias("is_source", "vertex")
    )
    endpoints = endpoints.withColumn("value", F.lit(1))
    if blocks:
        ones = blocks.members.selectExpr("vertex", "1 AS value")
        for is_source, oriented in enumerate([blocks, blocks.reversed()]):
            endpoints = endpoints.unionByName(
                oriented.deliver(ones).withColumn("is_source", F.lit(is_source))
            )
    return endpoints.groupBy("vertex").agg(
        F.expr("sum(value * (1 - is_source))").alias("in_degree"),
        F.expr("sum(value * is_source)").alias("out_degree"),
    )


def page_rank(
    edges: DataFrame,
    bicliques: Bicliques | None = None,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the PageRank ``score`` and degrees of each ``vertex``. Duplicate edges count once.

    The scores of dangling vertices (no outgoing edges) are redistributed evenly over all vertices,
    so the scores always sum to 1.
    """
    edges, blocks = deduplicate_edges(edges, bicliques)
    vertices = materialize(compute_degrees(edges, blocks))
    num_vertices = max(vertices.count(), 1)
    contribution = F.try_divide("score", "out_degree").alias("value")

    def update_ranks(state: DataFrame, messages: DataFrame) -> DataFrame:
        dangling_mass = (
            state.filter("out_degree = 0").agg(F.zeroifnull(F.sum("score"))).scalar()
        )
        contributions = messages.select(F.col("dst").alias("vertex"), contribution)
        if blocks:
            contributions = contributions.union(
                blocks.deliver(state.select("vertex", contribution))
            )
        aggregated = (
            vertices.unionByName(contributions, allowMissingColumns=True)
            .groupBy("vertex")
            .agg(
                F.max("in_degree").alias("in_degree"),
                F.max("out_degree").alias("out_degree"),
                F.zeroifnull(F.sum("value")).alias("score"),
            )
        )
        score = (1 - damping) / num_vertices + damping * (
            F.col("score") + dangling_mass / num_vertices
        )
        return aggregated.withColumn("score", score)

    ranks = vertices.withColumn("score", F.lit(1 / num_vertices))
    scratch = RollingScratch()
    with _prepare_message_passing(edges, vertices) as send_messages:
        for _ in range(iterations):
            ranks = scratch.hold(update_ranks(ranks, send_messages(ranks)))
    return ranks


def _most_frequent_label(votes_col: str) -> Column:
    """Aggregate to the ``label`` with the most votes, breaking ties by the smallest label."""
    return F.min(F.struct(-F.col(votes_col), "label"))["label"].alias("label")


def _add_block_votes(
    votes: DataFrame, members: DataFrame, class_totals: DataFrame
) -> DataFrame:
    """Add the vote totals of each member's destination class to its ``votes``.

    A label that a member receives only through its class cannot outrank the class's top label, so
    only that top label is added as a candidate.
    """
    top_labels = class_totals.groupBy("dst_class").agg(_most_frequent_label("value"))
    candidates = join_summary(members, top_labels, ["dst_class"])
    return (
        votes.unionByName(
            candidates.selectExpr("vertex", "label", "0 AS count", "0 AS votes")
        )
        .join(members, "vertex", "left")
        .join(class_totals, ["dst_class", "label"], "left")
        .selectExpr("vertex", "label", "count", "votes + zeroifnull(value) AS votes")
    )


def propagate_labels(
    edges: DataFrame, bicliques: Bicliques | None = None, iterations: int = 10
) -> DataFrame:
    """Run synchronous label propagation and return the final ``label`` of each ``vertex``.

    Edges are treated as undirected. Each vertex takes the most frequent label among itself and its
    neighbours, breaking ties by the smallest label.
    """
    undirected_edges = _symmetrize_edges(edges).select(
        "src", F.explode(F.array("src", "dst")).alias("dst")
    )
    if bicliques:
        bicliques = bicliques.both_ways()
        undirected_edges = undirected_edges.union(
            bicliques.senders.select("src", "src")
        )
    undirected_edges, blocks = deduplicate_edges(undirected_edges, bicliques)
    vertices = compute_degrees(undirected_edges).drop("in_degree")
    if blocks:
        vertices = vertices.join(
            blocks.members.select("vertex"), "vertex", "full"
        ).fillna(0)
    vertices = materialize(vertices)

    labels = vertices.withColumn("label", F.col("vertex"))
    scratch = RollingScratch()
    totals_scratch = RollingScratch()
    # Edges are symmetric, so a vertex's incoming message count equals its out-degree.
    out_degree = F.sum("count").alias("out_degree")
    with _prepare_message_passing(undirected_edges, vertices) as send_messages:
        for _ in range(iterations):
            votes = (
                send_messages(labels)
                .groupBy(F.col("dst").alias("vertex"), "label")
                .count()
            )
            votes = votes.withColumn("votes", F.col("count"))
            if blocks:
                class_totals = blocks.class_totals(
                    labels.withColumn("value", F.lit(1)), "label"
                )
                votes = _add_block_votes(
                    votes, blocks.members, totals_scratch.hold(class_totals)
                )
            new_labels = votes.groupBy("vertex").agg(
                out_degree, _most_frequent_label("votes")
            )
            labels = scratch.hold(new_labels)
    return labels.select("vertex", "label")


def _descend(edges: DataFrame, seed: int, scratch: ScratchDir) -> DataFrame:
    """Label each ``vertex`` by following lowest-hash neighbours for up to ``_DESCENT_STEPS`` hops."""
    candidates = edges.selectExpr("src AS vertex", "explode(array(src, dst)) AS label")
    min_hash_label = F.min(F.struct(F.xxhash64("label", F.lit(seed)), "label"))[
        "label"
    ].alias("label")
    labels = pointers = scratch.hold(candidates.groupBy("vertex").agg(min_hash_label))
    for _ in range(_DESCENT_STEPS - 1):
        joined = labels.join(pointers.toDF("label", "next"), "label")
        labels = joined.selectExpr("vertex", "next AS label")
    return scratch.hold(labels)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each non-isolated ``vertex`` a representative of its component as ``label``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each vertex merges into a nearby one with a low hash, which shrinks the graph
    by a constant factor regardless of topology, so even long chains need few iterations.
    """
    with ScratchDir(edges.sparkSession) as scratch:
        active_edges, num_edges = scratch.hold_counted(
            _symmetrize_edges(edges.filter("src != dst")).distinct()
        )
        contractions: list[DataFrame] = []
        while num_edges:
            mapping = _descend(active_edges, len(contractions), scratch)
            contractions.append(mapping)
            active_edges, num_edges = scratch.hold_counted(
                active_edges.join(mapping.toDF("src", "new_src"), "src")
                .join(mapping.toDF("dst", "new_dst"), "dst")
                .selectExpr("new_src AS src", "new_dst AS dst")
                .filter("src != dst")
                .distinct()
            )
        labels = active_edges.toDF("vertex", "label")
        for mapping in reversed(contractions):
            labels = mapping.join(
                labels.toDF("label", "final"), "label", "left"
            ).select("vertex", F.coalesce("final", "label").alias("label"))
        return materialize(labels)


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``vertex`` in materialized ``(vertex, parent)`` rows.

    A root is a parent with no parent of its own. Pointer jumping doubles the distance covered in
    each iteration, so depth d takes log d iterations. Once an iteration resolves no new vertex, the
    remaining vertices lead into cycles and are dropped.
    """
    non_roots = parents.select(
        F.col("vertex").alias("root"), F.lit(False).alias("arrived")
    )
    scratch = RollingScratch()
    state = scratch.hold(
        parents.selectExpr("vertex", "parent AS root", "1L AS depth")
        .join(non_roots, "root", "left")
        .select("vertex", "root", "depth", F.col("arrived").isNull().alias("arrived"))
    )

    def jump_pointers(current: DataFrame) -> DataFrame:
        ancestors = current.toDF("root", "next_root", "next_depth", "next_arrived")
        advanced = current.filter("NOT arrived").join(ancestors, "root")
        return current.filter("arrived").union(
            advanced.selectExpr(
                "vertex", "next_root", "depth + next_depth", "next_arrived"
            )
        )

    prev_resolved = 0
    while True:
        num_resolved, total = state.agg(F.count_if("arrived"), F.count("*")).first()
        if num_resolved in (prev_resolved, total):
            return state.filter("arrived").drop("arrived")
        prev_resolved = num_resolved
        state = scratch.hold(jump_pointers(state))


def find_earliest_arrivals(
    temporal_edges: DataFrame,
    source: str,
    max_hops: int,
    bicliques: Bicliques | None = None,
) -> DataFrame:
    """Find the vertices reachable from ``source`` along paths with non-decreasing edge ``time``.

    For every other ``vertex``, returns the minimum ``hops`` and earliest ``time`` over all paths of
    at most ``max_hops`` edges. A vertex enters the frontier only when its arrival time has just
    improved. For bicliques, ``time`` is stored on the receiver rows.
    """
    start = {"vertex": source, "hops": 0, "time": -(2**63), "improved": True}
    one_row = temporal_edges.sparkSession.range(0, 1, numPartitions=1)
    scratch = RollingScratch()
    reached = scratch.hold(
        one_row.select(*(F.lit(start[name]).alias(name) for name in start))
    )
    for hops in range(1, max_hops + 1):
        frontier = reached.filter("improved").selectExpr(
            "vertex AS src", "time AS arrival"
        )
        out_edges = temporal_edges.join(frontier, "src").drop("src")
        if bicliques:
            out_edges = out_edges.unionByName(
                bicliques.entered_by(frontier).drop("crowd")
            )
        candidates = out_edges.filter("time >= arrival").select(
            F.col("dst").alias("vertex"), F.lit(hops).alias("hops"), "time"
        )
        previous_time = F.min(F.when(F.col("hops") < hops, F.col("time")))
        reached = scratch.hold(
            reached.drop("improved")
            .unionByName(candidates)
            .groupBy("vertex")
            .agg(
                F.min("hops").alias("hops"),
                F.min("time").alias("time"),
                (~F.min("time").eqNullSafe(previous_time)).alias("improved"),
            )
        )
    return reached.filter("hops > 0").drop("improved")
