"""Collectibles market reports: revenue, listings, floor prices, ownership and wash trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.analytics import events as typed
from chainlake.analytics.events import (
    DELISTED,
    LISTED,
    PURCHASED,
    extract_market_events,
)
from chainlake.functions.dates import WEEK, utc_date
from chainlake.operators import ordered
from chainlake.operators.joins import aggregate_joined
from chainlake.storage.scratch import materialize

_ITEM_KEY = ["collection", "item_id"]


def daily_revenue(events: DataFrame) -> DataFrame:
    """Compute the purchase count, exact revenue and distinct buyer count per day."""
    return (
        extract_market_events(events, [PURCHASED], ["price", "buyer"])
        .groupBy(utc_date().alias("event_date"))
        .agg(
            F.count("*").alias("purchase_count"),
            typed.sum_amounts("price").alias("revenue"),
            F.countDistinct("buyer").alias("buyer_count"),
        )
    )


def listing_outcomes(events: DataFrame) -> DataFrame:
    """Return each listing's earliest offer, outcome (sold, withdrawn or open) and time to close."""
    offer = F.struct(F.col("block_time").alias("listed_time"), "price", "collection")
    listings = materialize(
        extract_market_events(events, [LISTED], ["listing_id", "collection", "price"])
        .dropna()
        .groupBy("listing_id")
        .agg(F.min(offer).alias("offer"))
        .select("listing_id", "offer.collection", "offer.price", "offer.listed_time")
    )
    # "sold" sorts before "withdrawn", so a purchase takes precedence when timestamps tie.
    closing = F.struct(
        (F.col("block_time") - F.col("listed_time")).alias("seconds_open"),
        F.when(F.col("event_type") == PURCHASED, "sold")
        .otherwise("withdrawn")
        .alias("outcome"),
    )
    close_events = (
        extract_market_events(events, [PURCHASED, DELISTED], ["listing_id"])
        .join(listings.select("listing_id", "listed_time"), "listing_id")
        .filter("block_time >= listed_time")
    )
    first_closes = aggregate_joined(
        close_events, ["listing_id"], F.min(closing).alias("closing")
    )
    return listings.join(first_closes, "listing_id", "left").select(
        *listings.columns,
        F.coalesce("closing.outcome", F.lit("open")).alias("outcome"),
        "closing.seconds_open",
    )


def daily_floor_prices(events: DataFrame) -> DataFrame:
    """Compute the end-of-day open listing count and floor price per collection.

    To avoid exploding every listing by day, listings are grouped into cohorts by collection and
    open date. A cohort changes only when listings close, so only the intervals between those
    changes are exploded.
    """
    close_date = utc_date(F.col("listed_time") + F.col("seconds_open"))
    open_periods = (
        listing_outcomes(events)
        .select(
            "collection",
            "price",
            utc_date("listed_time").alias("opened"),
            F.coalesce(
                F.date_sub(close_date, 1), typed.get_latest_event_date(events)
            ).alias("until"),
        )
        .filter("opened <= until")
        .groupBy("collection", "opened", "until")
        .agg(F.count("*").alias("listings"), F.min("price").alias("price"))
    )
    cohort_window = Window.partitionBy("collection", "opened").orderBy(F.desc("until"))
    intervals = open_periods.select(
        "collection",
        F.coalesce(F.date_add(F.lead("until").over(cohort_window), 1), "opened").alias(
            "since"
        ),
        "until",
        F.sum("listings").over(cohort_window).alias("listings"),
        F.min("price").over(cohort_window).alias("price"),
    )
    return (
        intervals.withColumn("event_date", F.explode(F.sequence("since", "until")))
        .groupBy("collection", "event_date")
        .agg(
            F.sum("listings").alias("open_listings"),
            F.min("price").alias("floor_price"),
        )
    )


def ownership_history(events: DataFrame) -> DataFrame:
    """Build each item's ownership history (SCD Type 2). A row is valid until the next begins."""
    order_by = ["block_time", "tx_id", "owner_account"]
    receipts = (
        typed.extract_item_receipts(events)
        .filter("owner_account IS NOT NULL")
        .distinct()
    )
    owner_changes = (
        ordered.with_window_measures(
            receipts, _ITEM_KEY, order_by, giver=ordered.last_preceding("owner_account")
        )
        .filter("giver IS DISTINCT FROM owner_account")
        .select(*_ITEM_KEY, *order_by, F.lit(1).alias("one"))
    )
    holdings = ordered.with_window_measures(
        owner_changes,
        _ITEM_KEY,
        order_by,
        earlier=ordered.sum_preceding("one"),
        valid_to=ordered.next_value("block_time"),
    )
    return holdings.selectExpr(
        *_ITEM_KEY,
        "int(earlier + 1) AS holding_no",
        "owner_account",
        "block_time AS valid_from",
        "valid_to",
    )


def round_trip_trades(events: DataFrame, within_seconds: int = WEEK) -> DataFrame:
    """Find sales where a seller buys an item back within the time limit, including self-trades."""
    sale_columns = [*_ITEM_KEY, "block_time", "tx_id", "seller", "buyer"]
    purchases = extract_market_events(
        events, [PURCHASED], [*_ITEM_KEY, "seller", "buyer"]
    )
    sales = materialize(purchases.select(*sale_columns).dropna().distinct())
    prior_sales = sales.selectExpr(
        *_ITEM_KEY, "seller AS buyer", "block_time", "block_time AS sold_time"
    )
    return (
        ordered.join_as_of(
            sales,
            prior_sales,
            [*_ITEM_KEY, "buyer"],
            time="block_time",
            value="sold_time",
        )
        .selectExpr(*sale_columns, "block_time - sold_time AS seconds_since_sold")
        .filter(F.col("seconds_since_sold") <= within_seconds)
    )
