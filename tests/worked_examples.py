"""Small input datasets and hand-computed expected results for the report and audit queries.

All accounts, events and malformed payloads are synthetic. Each example covers the ties,
nulls and boundary values that matter to its query's semantics.
"""

from __future__ import annotations

from datetime import date, timedelta
from math import sqrt
from typing import Any, NamedTuple

from chainlake.analytics.events import (
    ACCOUNT_OPENED,
    CHARGED,
    DELISTED,
    LISTED,
    PURCHASED,
    QUOTED,
)
from chainlake.functions.dates import DAY, WEEK
from tests.builders import (
    Row,
    make_event,
    to_utc_datetime,
    node,
    optional,
    make_payload,
    make_text_payload,
)


class QueryExample(NamedTuple):
    """A query's input ``tables`` and expected rows (``answer``) for the selected ``columns``."""

    columns: list[str]
    answer: list[tuple[Any, ...]]
    tables: dict[str, list[Row]]


def make_example(
    columns: str, *expected_rows: tuple[Any, ...], **tables: list[Row]
) -> QueryExample:
    return QueryExample(columns.split(), list(expected_rows), tables)


def day(offset: int) -> date:
    """Return the date ``offset`` days after the Unix epoch. Day 0 is a Thursday."""
    return date(1970, 1, 1) + timedelta(offset)


def make_event_at(
    time: int, event_type: str, tx: str = "t", **fields: str | None
) -> dict:
    """Build an event with string fields. Pass ``out`` to set the ``from`` field."""
    payload_fields = {
        "from" if name == "out" else name: value for name, value in fields.items()
    }
    return make_event(
        event_type, make_text_payload(**payload_fields), block_time=time, tx_id=tx
    )


def make_contract_event(
    contract: str, proposer: str, time: int = 0, **overrides: Any
) -> dict:
    return make_event(f"{contract}.E", proposer=proposer, block_time=time, **overrides)


def make_block_header(height: int, epoch_seconds: float, collections: int = 1) -> tuple:
    return height, f"b{height}", to_utc_datetime(epoch_seconds), collections, True


def make_event_with_fields(event_type: str, field_names: str, time: int = 0) -> dict:
    return make_event(
        event_type,
        make_payload(*((name, UINT8_NODE) for name in field_names)),
        block_time=time,
    )


UINT8_NODE = node("UInt8", "1")

MARKET_EVENTS = [
    make_event_at(10, LISTED, id="tie", collection="c", price="5"),
    make_event_at(10, LISTED, id="tie", collection="c", price="4"),
    make_event_at(2 * DAY, DELISTED, id="tie"),
    make_event_at(2 * DAY, PURCHASED, id="tie"),
    make_event_at(DAY, LISTED, id="open", collection="c", price="3"),
    make_event_at(DAY - 1, PURCHASED, id="open"),
    make_event_at(20, LISTED, id="gone", collection="c", price="1"),
    make_event_at(20, DELISTED, id="gone"),
    make_event_at(3 * DAY, LISTED, id="no price", collection="c", price="-1"),
]

BUCKET_TABLES = {
    "block_headers": [
        make_block_header(1, 0),
        make_block_header(2, DAY - 1, collections=0),
        make_block_header(3, DAY),
    ],
    "block_objects": [
        (name, None, to_utc_datetime(0))
        for name in ("b1.cbor", "b2.cbor.tmp", "x.cbor")
    ],
}

EXAMPLES = {
    "daily_purchase_revenue": make_example(
        "event_date purchase_count revenue buyer_count",
        (day(0), 3, 5, 1),
        (day(1), 1, 0, 0),
        raw_events=[
            *[make_event_at(0, PURCHASED, price="2.5", buyer="0xa")] * 2,
            make_event_at(DAY - 1, PURCHASED, price="1e3", buyer="a"),
            make_event_at(DAY, PURCHASED, price=None),
            make_event_at(DAY, "A.other.Market.Purchased", price="9"),
        ],
    ),
    "listing_outcomes": make_example(
        "listing_id price listed_time outcome seconds_open",
        ("gone", 1, 20, "withdrawn", 0),
        ("open", 3, DAY, "open", None),
        ("tie", 4, 10, "sold", 2 * DAY - 10),
        raw_events=MARKET_EVENTS * 2,
    ),
    "daily_floor_prices": make_example(
        "event_date open_listings floor_price",
        *[(day(0), 1, 4), (day(1), 2, 3), (day(2), 1, 3), (day(3), 1, 3)],
        raw_events=MARKET_EVENTS * 2,
    ),
    "item_ownership_history": make_example(
        "holding_no owner_account valid_from valid_to",
        *[(1, "a", 1, 5), (2, "z", 5, 5), (3, "a", 5, None)],
        raw_events=[
            make_event_at(time, "C.ItemReceived", tx, id="7", to=owner)
            for time, tx, owner in [
                (1, "t", "0xa"),
                (2, "t", "a"),
                (5, "u", "a"),
                (5, "t", "z"),
            ]
        ]
        + [make_event_at(9, "C.ItemReceived", id="7", to=None)],
    ),
    "round_trip_trades": make_example(
        "block_time buyer seconds_since_sold",
        *[(WEEK, "a", WEEK), (3 * WEEK, "c", 0)],
        raw_events=[
            make_event_at(
                time, PURCHASED, collection="c", item="1", seller=seller, buyer=buyer
            )
            for time, (seller, buyer) in [(0, "ab"), (WEEK, "ba"), (2 * WEEK + 1, "ab")]
            * 2
            + [(3 * WEEK, "cc")]
        ],
    ),
    "token_transfers": make_example(
        "amount sender receiver kind",
        (0, None, "c", "credit_only"),
        (1, None, None, "debit_only"),
        (1, "a", "x", "transfer"),
        (1, "b", None, "transfer"),
        raw_events=[
            *(
                make_event_at(0, "T.Debited", amount="1.0", out=sender)
                for sender in ("b", None, "0xa")
            ),
            *(
                make_event_at(0, "T.Credited", amount="1", to=receiver)
                for receiver in (None, "x")
            ),
            make_event_at(0, "T.Credited", amount="0", to="c"),
            make_event_at(0, "T.Credited", amount="one", to="c"),
        ],
    ),
    "token_daily_balances": make_example(
        "account event_date credited debited balance",
        *[("a", day(0), 0, 6, -6), ("a", day(1), 0, 0, -6), ("a", day(5), 10, 0, 4)],
        raw_events=[
            *[make_event_at(DAY - 1, "T.Debited", amount="3", out="a")] * 2,
            make_event_at(DAY, "T.Credited", amount="0", to="a"),
            make_event_at(5 * DAY, "T.Credited", amount="10", to="0xa"),
            make_event_at(5 * DAY, "T.Credited", amount="10", to=None),
        ],
    ),
    "token_holder_concentration": make_example(
        "token holder_count total_held top_holder top_ten_share gini",
        ("Even", 16, 16, "a", 10 / 16, 0),
        ("T", 3, 7, "b", 1, (-2 * 1 + 0 * 3 + 2 * 3) / (3 * 7)),
        raw_events=[
            *(
                make_event_at(0, "T.Credited", amount=amount, to=account)
                for account, amount in ("a1", "c3", "b3", "d2")
            ),
            *(
                make_event_at(0, "T.Debited", amount="2", out=account)
                for account in "de"
            ),
            *(
                make_event_at(0, "Even.Credited", amount="1", to=account)
                for account in "abcdefghijklmnop"
            ),
        ],
    ),
    "credits_at_latest_quote": make_example(
        "block_time receiver quote_time rate worth",
        *[(9, None, None, None, None), (10, None, 10, 3, 6), (WEEK, None, 10, 3, 6)],
        raw_events=[
            *(make_event_at(time, "T.Credited", amount="2") for time in (9, 10, WEEK)),
            *(make_event_at(10, QUOTED, token="T", rate=rate) for rate in "313"),
            make_event_at(11, QUOTED, token="T", rate=None),
            make_event_at(1, QUOTED, token="t", rate="8"),
        ],
    ),
    "swap_hourly_candles": make_example(
        "hour_start open_price high_price low_price close_price mean_price base_volume swap_count",
        (0, 2, 5, 0.5, 1, 12 / 8, 8, 4),
        (3600, 7, 7, 7, 7, 7, 1, 1),
        raw_events=[
            make_event_at(time, "P.Swapped", tx, base=base, quote=quote)
            for time, (tx, base, quote) in zip(
                (0, 0, 3599, 3599, 3600, 3600),
                ("a15", "a12", "b44", "a21", "a17", "a09"),
            )
        ],
    ),
    "event_volume_rollup": make_example(
        "depth event_date contract event_name event_count tx_count proposer_count",
        (0, None, None, None, 4, 2, 2),
        (1, day(0), None, None, 3, 2, 2),
        (1, day(1), None, None, 1, 1, 1),
        (2, day(0), "C", None, 3, 2, 2),
        (2, day(1), "", None, 1, 1, 1),
        (3, day(0), "C", "E", 2, 1, 1),
        (3, day(0), "C", "F", 1, 1, 1),
        (3, day(1), "", "Dotless", 1, 1, 1),
        raw_events=[
            *[make_contract_event("C", "bob")] * 2,
            make_event_at(DAY - 1, "C.F"),
            make_event_at(DAY, "Dotless"),
        ],
    ),
    "top_contracts_per_day": make_example(
        "place contract proposer_count event_count reach",
        (1, "wide", 2, 2, 2 / 3),
        (2, "busy", 1, 5, 1 / 3),
        *((rank, name, 1, 1, 1 / 3) for rank, name in enumerate("Zabcdefg", 3)),
        raw_events=[
            *(make_contract_event("wide", proposer) for proposer in "ab"),
            *[make_contract_event("busy", "a")] * 5,
            *(make_contract_event(name, "a") for name in "abcdefgZ"),
            make_contract_event("h", "c"),
        ],
    ),
    "event_volume_anomalies": make_example(
        "contract event_date event_count baseline spread z_score",
        ("Even", day(7), 3, 1, 0, None),
        ("Once", day(7), 0, 1, sqrt(7), -1 / sqrt(7)),
        raw_events=[
            *(
                make_contract_event("Even", "a", day_offset * DAY)
                for day_offset in [*range(8), 7, 7]
            ),
            *[make_contract_event("Once", "a")] * 7,
        ],
    ),
    "contract_audience_overlap": make_example(
        "contract_a contract_b shared_accounts jaccard lift",
        ("Z", "a", 1, 1 / 4, 1 * 5 / (2 * 3)),
        raw_events=[
            make_contract_event(*pair)
            for pair in ("ap", "ap", "aq", "Zp", "Zr", "Zs", "ct")
        ],
    ),
    "frequent_event_sets": make_example(
        "event_types set_size tx_count support",
        ("A,B", 2, 4, 4 / 600),
        ("A,B,C", 3, 3, 0.005),
        ("A,C", 2, 3, 0.005),
        ("B,C", 2, 3, 0.005),
        raw_events=[
            make_event_at(0, event_type, str(tx_index))
            for tx_index, event_types in enumerate(
                ["CBA"] * 3 + ["AAB", "AD", "AD"] + ["D"] * 594
            )
            for event_type in event_types
        ],
    ),
    "daily_active_accounts": make_example(
        "event_date active_accounts new_accounts weekly_accounts total_accounts",
        *[(day(0), 2, 2, 2, 2), (day(6), 1, 1, 3, 3), (day(7), 1, 0, 2, 3)],
        raw_events=[
            make_contract_event("C", "a", authorizers="a,,b", payer="pays only"),
            make_contract_event("C", "c", 7 * DAY - 1),
            make_contract_event("C", "a", 7 * DAY),
        ],
    ),
    "weekly_retention_cohorts": make_example(
        "cohort_week weeks_later active_accounts cohort_size retention",
        *[(day(-3), 0, 2, 2, 1), (day(-3), 2, 1, 2, 0.5), (day(4), 0, 1, 1, 1)],
        raw_events=[
            make_contract_event("C", *activity)
            for activity in zip("aabca", (0, 0, 4 * DAY - 1, 4 * DAY, 11 * DAY))
        ],
    ),
    "fee_payer_summary": make_example(
        "payer tx_count sponsored_txs sponsored_accounts fees sponsored_fees",
        *[("alice", 1, 0, 0, 0, 0), ("bank", 3, 2, 1, 8, 4)],
        raw_events=[
            *[
                make_event_at(0, CHARGED, "t", amount="2")
                | {"payer": "bank", "authorizers": "banker"}
            ]
            * 2,
            make_event_at(0, CHARGED, "u", amount=None) | {"payer": "bank"},
            make_event_at(0, CHARGED, "v", amount="4")
            | {"payer": "bank", "authorizers": "x,bank"},
            make_event(CHARGED, "unreadable"),
        ],
    ),
    "onboarding_funnel": make_example(
        "opened_date opened_accounts funded_accounts active_accounts buying_accounts",
        (day(0), 4, 2, 1, 1),
        raw_events=[
            *(
                make_event_at(5, ACCOUNT_OPENED, address=account)
                for account in ("0xall", "idle", "zero", "early", None)
            ),
            make_event_at(DAY, ACCOUNT_OPENED, address="all"),
            *(
                make_event_at(5, "T.Credited", amount="1", to=account)
                for account in ("all", "idle")
            ),
            make_event_at(5, "T.Credited", amount="0", to="zero"),
            make_event_at(4, "T.Credited", amount="1", to="early"),
            *(
                make_contract_event("C", "all", 5),
                make_contract_event("C", "idle", 4),
                make_contract_event("C", "zero", 9),
            ),
            *(
                make_event_at(5, PURCHASED, buyer=account)
                for account in ("all", "idle")
            ),
        ],
    ),
    "address_activity_index": make_example(
        "account mentioned_as event_count first_time last_time",
        ("a", "authorizer", 1, 1, 1),
        ("a", "proposer", 2, 1, 2),
        ("alice", "payer", 2, 1, 2),
        ("b", "field", 1, 2, 2),
        raw_events=[
            make_contract_event("C", "A", 1, authorizers="a,,A"),
            make_contract_event("C", "a", 2)
            | {
                "payload": make_payload(
                    x=node("Address", "0XB"),
                    y=optional(node("Address", "0xb")),
                    nested=node("Array", [node("Address", "0xc")]),
                    text=node("String", "0xd"),
                )
            },
        ],
    ),
    "height_gaps": make_example(
        "gap_start gap_end missing_count time_before time_after",
        *[(3, 3, 1, 1, 7), (5, 8, 4, 7, DAY)],
        block_headers=[
            make_block_header(1, 0),
            make_block_header(2, 1.9),
            make_block_header(4, 7),
            make_block_header(9, DAY),
        ],
    ),
    "block_production_stats": make_example(
        "hour_start block_count idle_blocks interval_count mean_micros median_micros max_micros",
        (0, 1, 0, 0, None, None, None),
        (3600, 3, 2, 2, 1_250_000, -500_000, 3_000_000),
        block_headers=[
            make_block_header(1, 3599),
            make_block_header(2, 3602, 0),
            make_block_header(3, 3601.5, -1),
            make_block_header(5, 3700),
        ],
    ),
    "missing_block_objects": make_example(
        "height block_id", (2, "b2"), **BUCKET_TABLES
    ),
    "reconcile_block_objects": make_example(
        "object_name finding height",
        *[
            ("b2.cbor", "missing", 2),
            ("b2.cbor.tmp", "stray", None),
            ("x.cbor", "orphan", None),
        ],
        **BUCKET_TABLES,
    ),
    "archive_coverage_by_day": make_example(
        "block_date archived_blocks absent_blocks headerless_blocks late_blocks refiled_blocks",
        (day(0), 2, 1, 1, 1, 2),
        block_headers=[
            make_block_header(1, 0),
            make_block_header(2, 1),
            make_block_header(3, 2, collections=0),
            make_block_header(4, DAY),
        ],
        raw_events=[
            make_event(block_id=block_id, block_time=time, file_date=day(file_day))
            for block_id, time, file_day in [
                ("b1", DAY, 0),
                ("b1", DAY, 1),
                ("x", 5, 1),
                ("x", DAY, 2),
            ]
        ],
    ),
    "schema_drift_by_day": make_example(
        "event_date field_name previous_date drift old_tags new_tags",
        (day(3), "Gone", day(0), "added", None, ""),
        (day(3), "gone", day(0), "removed", "UInt8", None),
        (day(3), "n", day(0), "retagged", "UInt8", "String,UInt8"),
        raw_events=[
            make_event(
                "T",
                make_payload(n=UINT8_NODE, gone=UINT8_NODE, unset=optional(None)),
                block_time=0,
            ),
            make_event(
                "T", make_payload(unset=UINT8_NODE, n=UINT8_NODE), block_time=3 * DAY
            ),
            make_event_at(3 * DAY, "T", n="x", Gone=None),
            make_event_at(DAY, "T"),
        ],
    ),
    "positional_misalignment_audit": make_example(
        "event_type table_fields aligned_rows wrong_width_rows shifted_rows",
        ("T", "a,b", 2, 1, 2),
        raw_events=[
            *(make_event_with_fields("T", "ba"), make_event_with_fields("T", "aba")),
            *(
                make_event_with_fields("T", field_names, time=1)
                for field_names in ("ab", "ab", "aB")
            ),
        ],
    ),
    "similar_event_schemas": make_example(
        "type_a type_b shared_fields jaccard",
        *[("A.x", "B.x", 3, 3 / 5), ("A.y", "B.x", 3, 3 / 4)],
        raw_events=[
            *(
                make_event_with_fields("A.x", "abcd"),
                make_event_with_fields("A.y", "abc"),
            ),
            *(
                make_event_with_fields("B.x", "ABCcE"),
                make_event_with_fields("C.x", "abz"),
            ),
        ],
    ),
    "infer_required_columns": make_example(
        "field_name event_count absent_count null_count ever_optional column_type",
        ("absent", 2, 1, 0, False, "INT2"),
        ("empty", 2, 0, 1, False, "INT2"),
        ("last", 2, 0, 0, False, "INT2 NOT NULL"),
        ("wrapped", 2, 0, 0, True, "INT2"),
        raw_events=[
            make_event(
                "T",
                make_payload(
                    absent=UINT8_NODE,
                    empty=UINT8_NODE,
                    last=UINT8_NODE,
                    wrapped=optional(UINT8_NODE),
                ),
            ),
            make_event(
                "T",
                make_payload(
                    ("last", optional(None)),
                    last=UINT8_NODE,
                    empty=node("UInt8", ""),
                    wrapped=UINT8_NODE,
                ),
            ),
        ],
    ),
    "profile_event_fields": make_example(
        "field_name present_count filled_count distinct_count min_bytes max_bytes top_value "
        "top_count",
        ("a", 6, 5, 3, 1, 2, "z", 2),
        ("b", 1, 0, 0, None, None, None, 0),
        raw_events=[
            *(make_event_at(0, "T", a=text) for text in [*"ééz", "z", "z ", ""]),
            make_event_at(0, "T", b=None),
        ],
    ),
    "export_damage_audit": make_example(
        "field_name value_count with_quote with_asterisk with_return with_outer_space too_long "
        "damaged_count",
        ("a", 6, 1, 1, 1, 1, 1, 4),
        raw_events=[
            make_event_at(0, "T", a=text, clean="in ner")
            for text in (
                '"*"',
                "a\rb",
                "tab\t",
                "é" * 32_768,
                "x" * 65_535,
                "fine",
                None,
            )
        ],
    ),
}
