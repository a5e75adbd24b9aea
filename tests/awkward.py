"""A small synthetic chain dataset with ties, name collisions, duplicates and malformed records.

Values are drawn from very short lists, so every tie-break and boundary is exercised many times.
"""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from random import Random
from typing import Any

from chainlake.analytics import events as known
from chainlake.functions.dates import DAY, utc_midnight_seconds
from tests import builders as make
from tests.builders import DAY_1, node, optional

_START = utc_midnight_seconds(DAY_1)
_OFFSETS = (0, 1, 899, 900, 1_800, 1_801, 3_599, 3_600, 3_601, 5_401, DAY - 1)
_DAYS = (0, 1, 2, 3, 7, 8, 9, 16, 17)
_ACCOUNTS = [f"{number:016x}" for number in range(10, 24)]
_AMOUNT_STRINGS = (
    "1",
    "1.0",
    "01.00000000",
    "2.5",
    "0",
    "999999999999.99999999",
    "1e3",
    " 1",
    "-1",
    "",
)
_INTEGER_STRINGS = (
    "7",
    "-0",
    "007",
    "32768",
    "2147483648",
    *("9" * n for n in (19, 38, 39)),
)
_INTEGER_STRINGS += ("1.5", "1.", "+1")
_SPECIAL_STRINGS = (
    'a"b',
    "2*3",
    " pad ",
    "a\tb\nc",
    "a\rb",
    "}",
    '{"name":"id",',
    "\\",
)
_SPECIAL_STRINGS += ("é", "😀", "ｚ", "true")
_FIELD_NAMES = (
    "id",
    "ID",
    "id_2",
    "Id_2",
    "date",
    "newdate",
    "PAYER",
    "time",
    'q"q',
    "a.b",
    "a`b",
    "é",
)
_TYPE_TAGS = (
    "UInt8",
    "Int32",
    "Int64",
    "UInt256",
    "Fix64",
    "UFix64",
    "Address",
    "String",
    "Mystery",
)
_EDGE_CASE_EVENT_TYPES = (
    "A.b_c",
    "A_b.c",
    "a.B.c",
    "A.b.c_2",
    "Credited",
    "x y/z=%41.É",
    "12",
    "q'${x}.`",
)
_MALFORMED_PAYLOADS = (
    None,
    "",
    "{",
    "[]",
    "null",
    '{"value":{"fields":null}}',
    '{"value":{"fields":[1]}}',
)


def _random_address(rng: Random) -> dict[str, Any]:
    account = rng.choice(_ACCOUNTS)
    variants = [f"0x{account}"] * 8 + [account, f"0X{account.upper()}"]
    return (
        optional(None)
        if rng.random() < 0.1
        else optional(node("Address", rng.choice(variants)))
    )


def _random_amount(rng: Random) -> dict[str, Any]:
    return node(
        rng.choice(("UFix64", "UFix64", "String")),
        rng.choice(_AMOUNT_STRINGS[:3] + _AMOUNT_STRINGS),
    )


def _random_nested_node(rng: Random, depth: int) -> Any:
    leaves = [
        node("Bool", False),
        node("Int", 5),
        node("Fix64", 1.5),
        node("String", ""),
        {},
    ]
    if depth == 0:
        return rng.choice(leaves)
    children = [_random_nested_node(rng, depth - 1) for _ in range(rng.randrange(3))]
    return rng.choice(
        [
            *leaves,
            optional(children[0] if children else None),
            node("Array", children),
            node(
                "Dictionary",
                [{"key": node("String", "k\t"), "value": child} for child in children],
            ),
            node(
                "Struct",
                {
                    "id": "s",
                    "fields": [{"name": "f", "value": child} for child in children],
                },
            ),
        ]
    )


def _random_edge_case_field(rng: Random, event_type: str) -> tuple[str, Any]:
    name = rng.choice(_FIELD_NAMES)
    default_tag_index = (_FIELD_NAMES.index(name) + len(event_type)) % len(_TYPE_TAGS)
    tag = _TYPE_TAGS[default_tag_index - (rng.random() < 0.1)]
    scalar = node(
        tag, rng.choice(_INTEGER_STRINGS + _AMOUNT_STRINGS + _SPECIAL_STRINGS)
    )
    return name, rng.choice(
        [scalar, scalar, optional(scalar), _random_nested_node(rng, 3)]
    )


def _random_event_content(rng: Random) -> tuple[str, list[tuple[str, Any]]]:
    item_id = node("UInt64", rng.choice(("1", "2", "02", "3", "")))
    listing_id = node("UInt64", str(rng.randrange(25)))
    token = rng.choice(("A.1.Coin", "A.1.Coin", "A.2.Coin"))
    collection = rng.choice(("A.1.Cards", "B.C"))
    sale_fields = [
        ("id", listing_id),
        ("collection", node("String", collection)),
        ("item", item_id),
    ]
    sale_fields += [("price", _random_amount(rng)), ("seller", _random_address(rng))]
    edge_case_type = rng.choice(_EDGE_CASE_EVENT_TYPES)
    choices = [
        (
            f"{token}.Debited",
            [("amount", _random_amount(rng)), ("from", _random_address(rng))],
        ),
        (
            f"{token}.Credited",
            [("amount", _random_amount(rng)), ("to", _random_address(rng))],
        ),
        (
            edge_case_type,
            [
                _random_edge_case_field(rng, edge_case_type)
                for _ in range(rng.randrange(5))
            ],
        ),
    ] * 3 + [
        (f"{collection}.ItemReceived", [("id", item_id), ("to", _random_address(rng))]),
        (
            f"{collection}.ItemMinted",
            [("id", item_id), ("tier", node("UInt8", rng.choice("12")))],
        ),
        (known.LISTED, sale_fields),
        (
            known.PURCHASED,
            [
                *sale_fields,
                ("buyer", _random_address(rng)),
                ("payer", _random_address(rng)),
            ],
        ),
        (known.DELISTED, [("id", listing_id)]),
        (
            "A.3.Pool.Swapped",
            [("base", _random_amount(rng)), ("quote", _random_amount(rng))],
        ),
        (known.CHARGED, [("amount", _random_amount(rng))]),
        (
            known.QUOTED,
            [("token", node("String", "A.1.Coin")), ("rate", _random_amount(rng))],
        ),
        (
            known.ACCOUNT_OPENED,
            [("address", node("Address", f"0x{rng.choice(_ACCOUNTS[2:])}"))],
        ),
    ]
    return rng.choice(choices)


def _random_typed_payload(rng: Random) -> tuple[str, str | None]:
    event_type, entries = _random_event_content(rng)
    if entries and rng.random() < 0.1:
        entries = rng.sample(
            [*entries, (entries[0][0], _random_amount(rng))], len(entries) + 1
        )
    payload = make.make_payload(*entries)
    malformed = (
        rng.choice(_MALFORMED_PAYLOADS),
        payload[: rng.randrange(len(payload))],
        payload + rng.choice("x}]"),
    )
    return event_type, rng.choice(
        [payload] * 24 + [make.restyled(payload)] * 6 + list(malformed)
    )


def _random_event(rng: Random, days: tuple[int, ...]) -> dict[str, Any]:
    day = rng.choice(days)
    tx_number = rng.randrange(70)
    proposer = rng.choice(_ACCOUNTS[:1] * 6 + _ACCOUNTS)
    related_account = _ACCOUNTS[_ACCOUNTS.index(proposer) // 4 * 4]
    return make.make_event(
        *_random_typed_payload(rng),
        block_id=f"block{day}-{rng.randrange(12)}",
        tx_id=make.tx_id(tx_number),
        proposer=proposer,
        payer=rng.choice((proposer, related_account, _ACCOUNTS[1])),
        authorizers=rng.choice(
            (None, "", ",", proposer, f"{related_account},,{related_account}")
        ),
        block_time=_START
        + day * DAY
        + rng.choice(_OFFSETS[: 1 + tx_number % len(_OFFSETS)]),
        file_date=DAY_1 + timedelta(days=day + (rng.random() < 0.2)),
    )


def _add_duplicates(rng: Random, rows: list[Any]) -> list[Any]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_log_line(rng: Random) -> tuple[Any, str]:
    file_date, line = make.to_log_line(_random_event(rng, _DAYS[:1]))
    fields = line.split("\t")
    fields[rng.randrange(len(fields))] = rng.choice(("", "0012", "١٢", "1" * 11, '"'))
    malformed = [
        "",
        line[: rng.randrange(len(line))],
        line + line,
        f"{line}\r",
        "\t".join(fields),
    ]
    return file_date, rng.choice([line] * 20 + malformed)


def _random_chain_tables(rng: Random) -> dict[str, list[Any]]:
    headers = []
    objects = []
    records = []
    height = 100
    for day in _DAYS[:3]:
        for block_index, offset in enumerate(_OFFSETS):
            block_id = f"block{day}-{block_index}"
            seconds = _START + day * DAY + offset + 0.5
            height += rng.choice((1, 1, 1, 1, 2, 9))
            sealed = rng.random() < 0.8 and (day, block_index) < (2, 8)
            headers.append(
                (
                    height,
                    block_id,
                    make.to_utc_datetime(seconds),
                    rng.randrange(-1, 7),
                    sealed,
                )
            )
            events = [
                (rng.randrange(9), *_random_typed_payload(rng))
                for _ in range(rng.randrange(7))
            ]
            content = make.encode_cbor(
                make.record(seconds, _add_duplicates(rng, events))
            )
            content = rng.choice(
                [content] * 12 + [None, b"", content[:-1], content + b"\0"]
            )
            name = block_id + rng.choice([".cbor"] * 8 + [".cbor.tmp", "x.cbor"])
            objects.append(
                (
                    name,
                    content,
                    make.to_utc_datetime(seconds + rng.choice((0, 0.5, 2 * DAY))),
                )
            )
            decoded = [
                (
                    make.tx_id(tx_number) if tx_number else None,
                    event_type,
                    None if body is None else f"{body}\n\n".encode(),
                )
                for tx_number, event_type, body in events
            ]
            error = rng.choice([None] * 8 + ["cut"])
            records.append(
                (block_id, rng.choice((int(seconds), None)), decoded or None, error)
            )
    authorizers = (None, [], [None], _ACCOUNTS[:1], [_ACCOUNTS[2], None, _ACCOUNTS[1]])
    transactions = [
        (make.tx_id(n), *_ACCOUNTS[n : n + 2], authorizers[n % 5]) for n in range(1, 8)
    ]
    return {
        "block_headers": rng.sample(headers, len(headers)),
        "block_objects": objects,
        "block_records": _add_duplicates(rng, records),
        "chain_transactions": transactions * 2,
    }


def _make_definitions() -> list[tuple[Any, str]]:
    prefix = "create table if not exists test."
    lines = [
        f'{prefix}A_b ( "Date" DATE NOT NULL, "x" TEXT ,  "n"  NUMERIC(38, 0) );',
        f'{prefix}a_B ( "Date" DATE NOT NULL,"n" NUMERIC(20,8) NOT NULL  );',
        f'{prefix}latest.test.x ( "a b" INT2 );',
        f'{prefix}Known ( "a" INT2 );',
        f'{prefix}Cut ( "a" INT',
        f'-- {prefix}Comment ( "a" INT2 );',
        f'{prefix.upper()}Loud ( "a" INT2 );',
        "",
    ]
    return [(DAY_1 + timedelta(days=n % 3), line) for n, line in enumerate(lines * 4)]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write all input tables into ``folder`` and return its path."""
    rng = Random(seed)
    registered_fields = zip(
        _FIELD_NAMES[:4] * 2, (0, 2, 5, 6) * 2, rng.choices([*_TYPE_TAGS, "None"], k=8)
    )
    return make.write_tables(
        folder,
        **_random_chain_tables(rng),
        raw_events=_add_duplicates(
            rng, [_random_event(rng, _DAYS) for _ in range(1_500)]
        ),
        log_lines=_add_duplicates(rng, [_random_log_line(rng) for _ in range(400)]),
        account_labels=[
            (rng.choice(_ACCOUNTS), rng.choice((True, False, None))) for _ in range(16)
        ],
        registry_fields=[
            (_EDGE_CASE_EVENT_TYPES[n // 4], *field)
            for n, field in enumerate(registered_fields)
        ],
        ddl_lines=_make_definitions(),
        dataset_entries=[
            (9, 1, "test", "known", None),
            (4, 1, "test", "known", None),
            (5, 2, "test", "a_b", None),
            (6, 1, None, "a_b", None),
            (7, 1, "test", "A_b", None),
            (8, 1, "test", "a_1_coin_debited", None),
        ],
    )
