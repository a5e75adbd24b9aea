"""Token transfers, balances, concentration, valuation and exchange prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.analytics import events as typed
from chainlake.functions.dates import HOUR, floor_to, utc_date
from chainlake.operators.ordered import (
    join_as_of,
    number_rows,
    with_window_measures,
    sum_preceding,
)
from chainlake.storage.scratch import ScratchDir, materialize


def transfers(events: DataFrame) -> DataFrame:
    """Match debits to credits by transaction, token and amount, in account order.

    The n-th debit matches the n-th credit; unmatched rows are ``debit_only`` or ``credit_only``.
    Row numbering is distributed across tasks to handle skew, such as an airdrop with millions of
    equal credits.
    """
    match_keys = ["tx_id", "block_time", "token", "amount"]
    # The IDs only break ties between identical movements, and are stable once materialized.
    sort_columns = {
        "unknown": F.col("account").isNull(),
        "copy": F.monotonically_increasing_id(),
    }
    with ScratchDir(events.sparkSession) as scratch:
        movements = scratch.hold(
            typed.extract_token_movements(events).withColumns(sort_columns)
        )
        numbered = number_rows(
            movements,
            [*match_keys, "is_credit"],
            ["unknown", "account", "copy"],
            "turn",
        )
    kind_sql = """CASE WHEN count(*) = 2 THEN 'transfer'
                   WHEN max(is_credit) THEN 'credit_only' ELSE 'debit_only' END"""
    return (
        numbered.groupBy(*match_keys, "turn")
        .agg(
            F.expr("max(account) FILTER (WHERE NOT is_credit)").alias("sender"),
            F.expr("max(account) FILTER (WHERE is_credit)").alias("receiver"),
            F.expr(kind_sql).alias("kind"),
        )
        .drop("turn")
    )


def daily_balances(events: DataFrame) -> DataFrame:
    """Compute daily credits, debits and running balance (starting at 0) per token and account."""
    daily_totals = (
        typed.extract_account_movements(events)
        .groupBy("token", "account", utc_date().alias("event_date"))
        .agg(
            typed.sum_amounts(F.when(F.col("is_credit"), F.col("amount"))).alias(
                "credited"
            ),
            typed.sum_amounts(F.when(~F.col("is_credit"), F.col("amount"))).alias(
                "debited"
            ),
            F.sum("change").alias("change"),
        )
    )
    running_window = Window.partitionBy("token", "account").orderBy("event_date")
    balance = F.sum("change").over(running_window).cast(typed.TOTAL_TYPE)
    return daily_totals.withColumn("balance", balance).drop("change")


def holder_concentration(events: DataFrame) -> DataFrame:
    """Compute the holder count, top holder, top-ten share and Gini coefficient per token.

    Holders with equal balances form one tier. Each tier adds ``held * (2 * richer + holders)`` to
    a sum S, where ``richer`` is the number of holders with a higher balance. The Gini coefficient
    is 1 - S / (n * total).
    """
    tiers = (
        typed.extract_account_movements(events)
        .groupBy("token", "account")
        .agg(F.sum("change").alias("balance"))
        .filter("balance > 0")
        .groupBy("token", (-F.col("balance")).alias("richest_first"))
        .agg(
            F.count("*").alias("holders"),
            F.sum("balance").alias("held"),
            F.min("account").alias("account"),
        )
    )
    ranked = with_window_measures(
        tiers, ["token"], ["richest_first"], richer=sum_preceding("holders")
    )
    top_ten_weight_sql = "greatest(0, least(holders, 10 - richer)) / holders"
    weighted_sum_sql = "sum(double(held) * (2 * richer + holders))"
    return ranked.groupBy("token").agg(
        F.sum("holders").alias("holder_count"),
        typed.sum_amounts("held").alias("total_held"),
        F.min_by("account", "richer").alias("top_holder"),
        F.expr(
            f"least(1, sum(double(held) * ({top_ten_weight_sql})) / sum(double(held)))"
        ).alias("top_ten_share"),
        F.expr(f"1 - {weighted_sum_sql} / (double(sum(held)) * sum(holders))").alias(
            "gini"
        ),
    )


def valued_credits(events: DataFrame) -> DataFrame:
    """Value each credit with an as-of join to its token's quotes; ties use the highest rate."""
    quote = F.struct(F.col("block_time").alias("quote_time"), "rate")
    credits_with_quotes = join_as_of(
        materialize(typed.extract_token_credits(events)),
        typed.extract_rate_quotes(events).withColumn("quote", quote),
        keys=["token"],
        time="block_time",
        value="quote",
    )
    return credits_with_quotes.selectExpr(
        "tx_id",
        "block_time",
        "token",
        "account AS receiver",
        "amount",
        "quote.*",
        "double(amount) * double(quote.rate) AS worth",
    )


def hourly_candles(events: DataFrame) -> DataFrame:
    """Compute hourly OHLCV candles and the volume-weighted average price (VWAP) per pool."""
    price = F.col("quote").cast("double") / F.col("base").cast("double")
    sort_key = F.struct("block_time", "tx_id", "price")
    return (
        typed.extract_swaps(events)
        .withColumn("price", price)
        .groupBy("pool", floor_to("block_time", HOUR).alias("hour_start"))
        .agg(
            F.min(sort_key)["price"].alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max(sort_key)["price"].alias("close_price"),
            (F.sum("quote").cast("double") / F.sum("base").cast("double")).alias(
                "mean_price"
            ),
            typed.sum_amounts("base").alias("base_volume"),
            F.count("*").alias("swap_count"),
        )
    )
