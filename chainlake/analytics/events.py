"""Typed views of the events used by the reports.

Each view filters by event type before parsing, and reads fields by name regardless of type tag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.functions.dates import utc_date
from chainlake.functions.names import contract, event_name, has_event_name
from chainlake.functions.text import split_authorizers
from chainlake.operators.flatten import with_fields

# Event types emitted by the chain's built-in contracts.
LISTED = "A.0000000000000001.Market.Listed"
PURCHASED = "A.0000000000000001.Market.Purchased"
DELISTED = "A.0000000000000001.Market.Delisted"
CHARGED = "A.0000000000000002.Fees.Charged"
QUOTED = "A.0000000000000003.Rates.Quoted"
ACCOUNT_OPENED = "core.AccountOpened"

# Event names that any token, collection or exchange pool may emit.
DEBITED = "Debited"
CREDITED = "Credited"
ITEM_MINTED = "ItemMinted"
ITEM_RECEIVED = "ItemReceived"
SWAPPED = "Swapped"

# Maps each market event column to its source payload field.
_MARKET_FIELDS = {
    "listing_id": "id",
    "collection": "collection",
    "item_id": "item",
    "price": "price",
    "seller": "seller",
    "buyer": "buyer",
}

TOTAL_TYPE = "decimal(38,8)"


def parse_amount(column: str) -> Column:
    """Parse a string column as an exact decimal with the same name, or null if malformed."""
    text = F.col(column)
    is_valid = text.rlike(r"\A[0-9]{1,12}(\.[0-9]{1,8})?\z")
    return F.when(is_valid, text.try_cast("decimal(20,8)")).alias(column)


def account(address: Column | str) -> Column:
    """Strip the ``0x`` prefix from an address to match the event envelope's account format."""
    address = F.col(address) if isinstance(address, str) else address
    return F.when(address.startswith("0x"), F.substr(address, F.lit(3))).otherwise(
        address
    )


def sum_amounts(amounts: Column | str) -> Column:
    """Sum amounts as an exact decimal, returning 0 if there are no non-null values."""
    return F.zeroifnull(F.sum(amounts)).cast(TOTAL_TYPE)


def get_signers() -> Column:
    """Return an array of the transaction's distinct signers: its proposer and authorizers."""
    return F.array_union(F.array("proposer"), split_authorizers())


def get_latest_event_date(events: DataFrame) -> Column:
    """Return the UTC date of the latest event as a scalar subquery."""
    return events.agg(utc_date(F.max("block_time"))).scalar()


def _filter_by_event_type(events: DataFrame, *event_types: str) -> DataFrame:
    return events.filter(F.col("event_type").isin(*event_types))


def extract_token_movements(
    events: DataFrame, event_names: tuple[str, ...] = (DEBITED, CREDITED)
) -> DataFrame:
    """Extract token debits and credits with a valid amount; ``account`` is null if unknown."""
    filtered = events.filter(has_event_name(*event_names))
    movements = with_fields(filtered, amount="amount", out="from", into="to")
    is_credit = event_name() == CREDITED
    return movements.select(
        "tx_id",
        "block_time",
        contract().alias("token"),
        is_credit.alias("is_credit"),
        account(F.when(is_credit, F.col("into")).otherwise(F.col("out"))).alias(
            "account"
        ),
        parse_amount("amount"),
    ).filter("amount IS NOT NULL")


def extract_account_movements(events: DataFrame) -> DataFrame:
    """Extract token movements with a non-null account and add the signed balance ``change``."""
    movements = extract_token_movements(events).filter("account IS NOT NULL")
    return movements.withColumn("change", F.expr("if(is_credit, amount, -amount)"))


def extract_token_credits(events: DataFrame) -> DataFrame:
    """Extract token credits with a valid amount."""
    return extract_token_movements(events, (CREDITED,))


def extract_rate_quotes(events: DataFrame) -> DataFrame:
    """Extract published token rates."""
    quotes = with_fields(
        _filter_by_event_type(events, QUOTED), token="token", rate="rate"
    )
    return quotes.select("token", "block_time", parse_amount("rate")).dropna()


def extract_swaps(events: DataFrame) -> DataFrame:
    """Extract pool swaps with positive ``base`` and ``quote`` quantities."""
    swaps = with_fields(
        events.filter(has_event_name(SWAPPED)), base="base", quote="quote"
    )
    return swaps.select(
        contract().alias("pool"),
        "block_time",
        "tx_id",
        parse_amount("base"),
        parse_amount("quote"),
    ).filter("base > 0 AND quote > 0")


def extract_fee_charges(events: DataFrame) -> DataFrame:
    """Extract fee charges with their envelope columns; ``fee`` is null if malformed."""
    return with_fields(_filter_by_event_type(events, CHARGED), fee="amount").withColumn(
        "fee", parse_amount("fee")
    )


def extract_account_openings(events: DataFrame) -> DataFrame:
    """Extract account openings, using the transaction's proposer as the ``creator``."""
    openings = with_fields(
        _filter_by_event_type(events, ACCOUNT_OPENED), address="address"
    )
    return openings.select(
        account("address").alias("account"),
        F.col("proposer").alias("creator"),
        "block_time",
    ).filter("account IS NOT NULL")


def extract_item_mints(events: DataFrame) -> DataFrame:
    """Extract minted collectibles with their rarity tier."""
    mints = with_fields(
        events.filter(has_event_name(ITEM_MINTED)), item_id="id", tier="tier"
    )
    return mints.select(contract().alias("collection"), "item_id", "tier").dropna()


def extract_item_receipts(events: DataFrame) -> DataFrame:
    """Extract collectible receipts; ``owner_account`` is the recipient, or null if unknown."""
    receipts = with_fields(
        events.filter(has_event_name(ITEM_RECEIVED)), item_id="id", owner="to"
    )
    return receipts.select(
        contract().alias("collection"),
        "item_id",
        "block_time",
        "tx_id",
        account("owner").alias("owner_account"),
    ).filter("item_id IS NOT NULL")


def extract_market_events(
    events: DataFrame, event_types: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Extract ``columns`` from listing, purchase or delisting events; missing fields are null.

    Spark cannot prune fields inside a payload, so request only the columns you need.
    """
    fields = {column: _MARKET_FIELDS[column] for column in columns}
    converted = {
        "price": parse_amount("price"),
        "seller": account("seller").alias("seller"),
        "buyer": account("buyer").alias("buyer"),
    }
    return with_fields(_filter_by_event_type(events, *event_types), **fields).select(
        "event_type",
        "tx_id",
        "block_time",
        *(converted.get(column, column) for column in columns),
    )
