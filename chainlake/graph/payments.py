"""Payment graph analytics: PageRank, community detection, fund tracing and payer similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.analytics.events import extract_account_movements
from chainlake.graph import algorithms
from chainlake.graph.crowds import Bicliques, build_edges_and_bicliques
from chainlake.operators.joins import join_summary
from chainlake.operators.overlap import find_similar_sets
from chainlake.storage.scratch import materialize

# Debits and credits that match on these columns belong to the same payment.
_PAYMENT_JOIN_KEYS = ["tx_id", "token", "amount"]


def _split_debits_and_credits(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the debits and credits, deduplicated first to limit fan-out when they are joined."""
    credit_time = F.when(F.col("is_credit"), F.col("block_time")).alias("time")
    movements = materialize(
        extract_account_movements(events)
        .select(*_PAYMENT_JOIN_KEYS, "is_credit", "account", credit_time)
        .distinct()
    )
    return (
        movements.filter("NOT is_credit").selectExpr(
            *_PAYMENT_JOIN_KEYS, "account AS src"
        ),
        movements.filter("is_credit").selectExpr(
            *_PAYMENT_JOIN_KEYS, "account AS dst", "time"
        ),
    )


def build_payment_graph(events: DataFrame) -> tuple[DataFrame, Bicliques | None]:
    """Build ``(src, dst, time)`` edges by matching equal debits and credits in each transaction.

    Groups with many debited and credited accounts are returned as bicliques instead of edges.
    """
    return build_edges_and_bicliques(
        *_split_debits_and_credits(events), _PAYMENT_JOIN_KEYS
    )


def rank_accounts(events: DataFrame) -> DataFrame:
    """Compute each account's PageRank, in-degree and out-degree in the payment graph."""
    ranks = algorithms.page_rank(*build_payment_graph(events))
    return ranks.selectExpr("vertex AS account", "score", "in_degree", "out_degree")


def communities(events: DataFrame) -> DataFrame:
    """Detect communities of accounts that mostly pay each other, using label propagation."""
    members = algorithms.propagate_labels(*build_payment_graph(events)).toDF(
        "account", "community"
    )
    sizes = members.groupBy("community").agg(F.count("*").alias("community_size"))
    return join_summary(members, sizes, ["community"]).select(
        *members.columns, "community_size"
    )


def trace_funds(
    events: DataFrame, source: str | None = None, max_hops: int = 6
) -> DataFrame:
    """Find accounts that funds from ``source`` could have reached via payments in time order.

    ``source`` defaults to the account with the most distinct payees.
    """
    temporal_edges, bicliques = build_payment_graph(events)
    temporal_edges = materialize(temporal_edges.distinct())
    if source is None:
        degrees = algorithms.compute_degrees(
            *algorithms.deduplicate_edges(temporal_edges, bicliques)
        )
        top_payer = degrees.orderBy(F.desc("out_degree"), "vertex").first()
        source = top_payer.vertex if top_payer else ""
    return algorithms.find_earliest_arrivals(
        temporal_edges, source, max_hops, bicliques
    ).select(
        F.col("vertex").alias("account"),
        F.lit(source).alias("source_account"),
        F.col("hops").alias("min_hops"),
        F.col("time").alias("earliest_time"),
    )


def similar_payers(
    events: DataFrame,
    threshold: Fraction = Fraction(1, 2),
    min_payees: int = 4,
    service_payers: int = 100,
) -> DataFrame:
    """Find account pairs whose payee sets have high Jaccard similarity, a sign of an account farm.

    Payees with more than ``service_payers`` payers are treated as public services and excluded as
    uninformative, as are payers with fewer than ``min_payees`` remaining payees. An account that
    exceeds the service limit within a single payment is filtered out before the join, so those
    pairs are never generated.
    """
    debits, credits = _split_debits_and_credits(events)
    large_groups = (
        debits.groupBy(*_PAYMENT_JOIN_KEYS)
        .count()
        .filter(F.col("count") > service_payers + 1)
    )
    known_services = materialize(
        join_summary(credits, large_groups, _PAYMENT_JOIN_KEYS).select("dst").distinct()
    )
    payments = debits.join(
        credits.join(known_services, "dst", "left_anti"), _PAYMENT_JOIN_KEYS
    ).filter("src != dst")
    edges = materialize(payments.selectExpr("src AS owner", "dst AS member").distinct())
    services = edges.groupBy("member").count().filter(F.col("count") > service_payers)
    non_service_edges = join_summary(edges, services, ["member"], "left_anti")
    eligible_payers = (
        non_service_edges.groupBy("owner").count().filter(F.col("count") >= min_payees)
    )
    payees = materialize(
        join_summary(non_service_edges, eligible_payers, ["owner"], "left_semi")
    )
    similar_pairs = find_similar_sets(payees, threshold)
    return similar_pairs.toDF("account_a", "account_b", "shared_payees", "jaccard")
