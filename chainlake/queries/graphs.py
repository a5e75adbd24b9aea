"""Queries on the co-signer, account creation and payment graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlake.graph import accounts, payments
from chainlake.queries.inputs import read_events


def cosigner_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components of the co-signer graph."""
    return accounts.cosigner_clusters(read_events(spark, data_dir))


def account_creation_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each new account to its root ancestor in the account creation graph."""
    return accounts.creation_roots(read_events(spark, data_dir))


def transfer_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by centrality in the payment graph."""
    return payments.rank_accounts(read_events(spark, data_dir))


def transfer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly pay each other."""
    return payments.communities(read_events(spark, data_dir))


def trace_funds_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace possible fund flows up to six hops from the account with the most payees."""
    return payments.trace_funds(read_events(spark, data_dir))


def similar_payee_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts with nearly identical payee sets."""
    return payments.similar_payers(read_events(spark, data_dir))
