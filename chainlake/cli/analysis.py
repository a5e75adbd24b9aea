"""Commands that run queries, maintain derived tables and train models."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from chainlake.analytics import accounts, sketches
from chainlake.cli.commands import command, write_or_show
from chainlake.graph import payments
from chainlake.ml import (
    automation,
    forecast,
    prices,
    recommendations,
    segments,
    unusual,
)
from chainlake.plans import owners
from chainlake.plans.lake import Lake
from chainlake.queries.index import QUERIES
from chainlake.sources.tables import read_table, read_tables

# Maps each model name to its training job and input tables.
_MODELS = {
    "automation": (automation.classify_accounts, ["raw_events", "account_labels"]),
    "forecast": (forecast.forecast_volume, ["raw_events"]),
    "prices": (prices.appraise_sales, ["raw_events"]),
    "recommendations": (recommendations.recommend_contracts, ["raw_events"]),
    "segments": (segments.segment_accounts, ["raw_events"]),
    "unusual": (unusual.score_transactions, ["raw_events"]),
}


@command("query", "--tables", "--output", name=QUERIES)
def _query(spark: SparkSession, args: Namespace) -> None:
    """run a ready-made query"""
    write_or_show(QUERIES[args.name](spark, args.tables), args)


@command("update-owners", "days", "--tables", "--lake")
def _update_owners(spark: SparkSession, args: Namespace) -> None:
    """upsert the item owners table from the given dates' files"""
    events = read_table(spark, args.tables, "raw_events")
    owners.upsert_owners(Lake(spark, args.lake), events, args.days)


@command("estimate-accounts", "days", "--tables", "--lake", "--output")
def _estimate_accounts(spark: SparkSession, args: Namespace) -> None:
    """write account sketches for the given dates and estimate users from all stored sketches"""
    sketch_table = Lake(spark, args.lake).account_sketches
    events = read_table(spark, args.tables, "raw_events")
    sketch_table.replace(sketches.account_sketches(events), args.days)
    write_or_show(sketches.active_account_estimates(sketch_table.read()), args)


@command("index-addresses", "folder", "--tables")
def _index_addresses(spark: SparkSession, args: Namespace) -> None:
    """write an index of the event tables that mention each account to a new folder"""
    accounts.write_address_index(
        read_table(spark, args.tables, "raw_events"), args.folder
    )


@command("trace", "account", "--tables", "--output")
def _trace(spark: SparkSession, args: Namespace) -> None:
    """trace the possible destinations of an account's funds"""
    write_or_show(
        payments.trace_funds(
            read_table(spark, args.tables, "raw_events"), args.account
        ),
        args,
    )


@command("train", "folder", "--tables", model=_MODELS)
def _train(spark: SparkSession, args: Namespace) -> None:
    """train a model and save it to a new folder with its metrics and predictions"""
    job, table_names = _MODELS[args.model]
    predictions = job(*read_tables(spark, args.tables, *table_names), args.folder)
    predictions.write.parquet(f"{args.folder}/predictions")
