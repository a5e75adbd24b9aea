"""A synthetic two-day blockchain for tests, with one block per extraction scenario."""

from pathlib import Path

from chainlake.functions.dates import DAY, utc_midnight_seconds
from tests import builders as make
from tests.builders import DAY_1, DAY_2, node, tx_id

START = utc_midnight_seconds(DAY_1)
SOLD_PAYLOAD = make.make_payload(
    price=node("UFix64", "2.5"), payer=node("Address", "0x01")
)
OUT_OF_RANGE_PAYLOAD = make.make_payload(
    level=node("UInt8", "99999"), note=node("String", "")
)


def _encode_valid_record(offset_seconds, *events):
    return make.encode_cbor(make.record(START + offset_seconds, list(events) or None))


_ABSENT = object()
_SALE_EVENT = (1, "A.Shop.Sold", SOLD_PAYLOAD)

# (block ID, seconds since START, collection count, content, upload delay in days)
_BLOCKS = [
    ("midnight", 0, 1, _encode_valid_record(0, _SALE_EVENT, _SALE_EVENT), 0),
    (
        "gap",
        10,
        1,
        _encode_valid_record(
            10.9,
            _SALE_EVENT,
            (9, "X", SOLD_PAYLOAD),
            (9, "X", SOLD_PAYLOAD),
            (2, "B.Up", OUT_OF_RANGE_PAYLOAD),
        ),
        0,
    ),
    ("idle", 20, 0, _encode_valid_record(20, _SALE_EVENT, (9, "X", SOLD_PAYLOAD)), 0),
    ("idle-absent", 25, 0, _ABSENT, 0),
    ("quiet", 30, 1, _encode_valid_record(30), 0),
    ("absent", 40, 1, _ABSENT, 0),
    ("unread", 50, 1, None, 0),
    ("cut", 60, 1, _encode_valid_record(60, _SALE_EVENT)[:-1], 3),
    (
        "late",
        DAY - 1,
        1,
        _encode_valid_record(DAY - 1, (2, "B.Up", "a\tb\r\nc\n"), (2, "B.Up", None)),
        1,
    ),
    ("next-day", DAY, 1, _encode_valid_record(DAY, _SALE_EVENT), 0),
    ("unsealed", DAY + 1, 1, _encode_valid_record(DAY + 1, _SALE_EVENT), 0),
]

_ALICE_TX = (tx_id(1), "alice", "bank", "bob,alice")
_CAROL_TX = (tx_id(2), "carol", "carol", None)

EXPECTED_EVENTS = [
    (DAY_1, "gap", *_ALICE_TX, START + 10, "A.Shop.Sold", SOLD_PAYLOAD),
    (DAY_1, "gap", *_CAROL_TX, START + 10, "B.Up", OUT_OF_RANGE_PAYLOAD),
    (DAY_1, "late", *_CAROL_TX, START + DAY - 1, "B.Up", None),
    (DAY_1, "late", *_CAROL_TX, START + DAY - 1, "B.Up", "a b  c"),
    (DAY_1, "midnight", *_ALICE_TX, START, "A.Shop.Sold", SOLD_PAYLOAD),
    (DAY_1, "midnight", *_ALICE_TX, START, "A.Shop.Sold", SOLD_PAYLOAD),
    (DAY_2, "next-day", *_ALICE_TX, START + DAY, "A.Shop.Sold", SOLD_PAYLOAD),
]


def write_small_chain(output_dir: Path) -> str:
    """Write the chain's tables to ``output_dir`` and return its path."""
    return make.write_tables(
        output_dir,
        block_headers=[
            (
                height,
                block_id,
                make.to_utc_datetime(START + offset_seconds),
                n_collections,
                block_id != "unsealed",
            )
            for height, (block_id, offset_seconds, n_collections, _, _) in enumerate(
                _BLOCKS
            )
        ],
        block_objects=[
            (
                f"{block_id}.cbor",
                content,
                make.to_utc_datetime(START + offset_seconds + delay_days * DAY),
            )
            for block_id, offset_seconds, _, content, delay_days in _BLOCKS
            if content is not _ABSENT
        ]
        + [
            (
                "absent.cbor.tmp",
                _encode_valid_record(40, _SALE_EVENT),
                make.to_utc_datetime(START),
            )
        ],
        chain_transactions=[
            (tx_id(1), "alice", "bank", ["bob", None, "alice"]),
            (tx_id(2), "carol", "carol", []),
        ]
        * 2,
        dataset_entries=[
            (7, 1, "test", "b_up", None),
            (8, 2, "test", "a_shop_sold", None),
        ],
    )
