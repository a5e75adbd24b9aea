"""Group accounts by cosigning relationships and by creation lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.analytics.events import extract_account_openings, get_signers
from chainlake.graph.algorithms import connected_components, find_tree_roots
from chainlake.operators.joins import join_summary
from chainlake.storage.scratch import materialize


def cosigner_clusters(events: DataFrame) -> DataFrame:
    """Assign each signer to a connected component of cosigners, identified by its minimum account.

    An edge from the proposer to each signer connects them all without generating every signer pair.
    """
    edges = materialize(
        events.select("proposer", "authorizers")
        .distinct()
        .select(F.col("proposer").alias("src"), F.explode(get_signers()).alias("dst"))
    )
    accounts = (
        edges.select(F.col("dst").alias("vertex"))
        .distinct()
        .join(connected_components(edges), "vertex", "left")
        .select(
            F.col("vertex").alias("account"),
            F.coalesce("label", "vertex").alias("label"),
        )
    )
    clusters = accounts.groupBy("label").agg(
        F.min("account").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return join_summary(accounts, clusters, ["label"]).drop("label")


def creation_roots(events: DataFrame) -> DataFrame:
    """Return each created account's creator and root ancestor. The root is null within a cycle."""
    first_creator = F.min(F.struct("block_time", "creator"))["creator"]
    creators = materialize(
        extract_account_openings(events)
        .groupBy("account")
        .agg(first_creator.alias("creator"))
    )
    roots = find_tree_roots(creators.toDF("vertex", "parent")).selectExpr(
        "vertex AS account", "root AS root_account", "int(depth) AS generation"
    )
    tree_sizes = roots.groupBy("root_account").agg(F.count("*").alias("family_size"))
    return creators.join(
        join_summary(roots, tree_sizes, ["root_account"]), "account", "left"
    )
