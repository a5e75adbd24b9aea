"""Reports on usage, accounts, tokens and the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlake.analytics import accounts, market, sketches, tokens, volume
from chainlake.plans.lake import Lake
from chainlake.queries.inputs import read_events
from chainlake.storage.scratch import ScratchDir


def daily_purchase_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily purchase count, revenue and distinct buyers from raw payloads."""
    return market.daily_revenue(read_events(spark, data_dir))


def event_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up event, transaction and sender counts by day, contract and event name."""
    return volume.volume_rollup(read_events(spark, data_dir))


def top_contracts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used contracts per day."""
    return volume.top_contracts(read_events(spark, data_dir))


def event_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each contract's daily event volume against its previous week."""
    return volume.volume_anomalies(read_events(spark, data_dir))


def contract_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure user overlap between pairs of contracts."""
    return volume.audience_overlap(read_events(spark, data_dir))


def frequent_event_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of event types that frequently occur in the same transaction."""
    return volume.frequent_event_sets(read_events(spark, data_dir))


def daily_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily counts of active, new, trailing-week and cumulative accounts."""
    return accounts.daily_active(read_events(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each contract's weekly cohorts of new users."""
    return accounts.weekly_retention(read_events(spark, data_dir))


def fee_payer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transaction fees by payer, including how often each pays for other accounts."""
    return accounts.fee_payers(read_events(spark, data_dir))


def onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's new accounts that get funded, become active and make a purchase."""
    return accounts.onboarding_funnel(read_events(spark, data_dir))


def address_activity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an index of the event tables and roles in which each account appears."""
    return accounts.write_address_index(
        read_events(spark, data_dir), ScratchDir(spark).path
    )


def token_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match debits with credits to build sender-to-receiver transfers."""
    return tokens.transfers(read_events(spark, data_dir))


def token_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily flows and running balances per account and token."""
    return tokens.daily_balances(read_events(spark, data_dir))


def token_holder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure holder concentration for each token."""
    return tokens.holder_concentration(read_events(spark, data_dir))


def credits_at_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each credit at the last quoted rate for its token."""
    return tokens.valued_credits(read_events(spark, data_dir))


def swap_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly price candles and volumes per exchange pool."""
    return tokens.hourly_candles(read_events(spark, data_dir))


def item_ownership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collectible's ownership history as validity intervals."""
    return market.ownership_history(read_events(spark, data_dir))


def listing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each market listing to its sale or withdrawal."""
    return market.listing_outcomes(read_events(spark, data_dir))


def daily_floor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day floor price and open listings per collection."""
    return market.daily_floor_prices(read_events(spark, data_dir))


def round_trip_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely wash trades, where a seller buys an item back within a week."""
    return market.round_trip_trades(read_events(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a small sketch per contract and day, then estimate users over longer periods."""
    sketch_table = Lake.temporary(spark).account_sketches
    sketch_table.replace(sketches.account_sketches(read_events(spark, data_dir)))
    return sketches.active_account_estimates(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of credited amounts per token and day."""
    return sketches.amount_quantiles(read_events(spark, data_dir))


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent addresses in event payloads."""
    return sketches.frequent_addresses(read_events(spark, data_dir))
