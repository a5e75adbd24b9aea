"""Tests for payload parsing. The malformed payloads are synthetic."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chainlake.functions.payload import (
    field_addresses,
    is_compact,
    is_valid_payload,
    is_readable,
    pack_values,
    payload_shape,
)
from chainlake.operators import flatten
from chainlake.operators.nested import explode_nested_leaves
from tests.builders import make_event, create_df, node, optional, make_payload, restyled
from tests.support import rows

INT_NODE = node("Int", "1")

# (input node, expected tag, expected value)
ENTRY_CASES = [
    (node("UInt64", "18446744073709551615"), "UInt64", "18446744073709551615"),
    (node("String", ""), "String", None),
    (node("String", "a\tb\nc\rd"), "String", "a b c\rd"),
    (node("String", ' "2*3" '), "String", ' "2*3" '),
    (node("String", "true"), "String", "true"),
    (node("String", "ends with {"), "String", "ends with {"),
    (node("String", '"}},{"name":"x'), "String", '"}},{"name":"x'),
    (node("Mystery", "ゾ😀"), "Mystery", "ゾ😀"),
    (node("Bool", True), "None", None),
    (node("Int", 7), "None", None),
    (node("Array", [INT_NODE]), "None", None),
    ({"type": "Void"}, "None", None),
    ({"value": "typeless"}, "None", "typeless"),
    ("no node", "None", None),
    (optional(None), "None", None),
    (optional("no node"), "None", None),
    (optional(node("Address", "0x01")), "Address", "0x01"),
    (optional(node("String", "")), "String", None),
    (optional(node("Bool", False)), "None", None),
    (optional(optional(INT_NODE)), "None", None),
]

MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    f"[{make_payload(a=INT_NODE)}]",
    make_payload(a=INT_NODE)[:-1],
    make_payload(a=INT_NODE) + "x",
    make_payload(a=INT_NODE) + "}",
    make_payload(a=INT_NODE) * 2,
    make_payload(a=INT_NODE) + ',"x":1',
    make_payload(a=INT_NODE) + ',"x"',
    make_payload(a=INT_NODE) + ',"x"] junk',
    make_payload(a=INT_NODE) + ',"complete":true} junk',
    *(
        make_payload(a=INT_NODE, b="@").replace(
            '"@"', "[" * 1_100 + fragment + "]" * 1_100
        )
        for fragment in (
            "[}",
            "1,",
            "01",
            "1 2",
            '{"k"}',
            '"k":1',
            '{"k":1,}',
            "nul",
            "]",
            "-",
        )
    ),
    make_payload(a=INT_NODE).replace('"', "'"),
    make_payload(a=INT_NODE).replace('"1"', "NaN"),
    make_payload(a=INT_NODE).replace('"1"', '"raw\ttab"'),
    make_payload((1, INT_NODE)),
    '{"value":{"id":"x"}}',
    '{"value":{"fields":{}}}',
    '{"value":{"fields":[null]}}',
    '{"value":{"fields":[{"name":"a"},7]}}',
]


def create_events_df(spark, payloads):
    events = [
        make_event(body=payload, block_time=index)
        for index, payload in enumerate(payloads)
    ]
    return create_df(spark, events, "raw_events")


def parse(events, keep_nested=False):
    parsed = flatten.with_entries(events, keep_nested).orderBy("block_time").collect()
    return [
        row.entries and [(e.name, e.tag, e.value) for e in row.entries]
        for row in parsed
    ]


def test_entries_are_parsed_regardless_of_json_formatting(spark):
    compact = [make_payload(x=value) for value, _, _ in ENTRY_CASES]
    expected = [[("x", tag, value)] for _, tag, value in ENTRY_CASES]
    assert parse(create_events_df(spark, compact)) == expected
    assert parse(create_events_df(spark, map(restyled, compact))) == expected


def test_compact_payloads_qualify_for_fast_path(spark):
    compact = make_payload(
        a=INT_NODE, b=optional(INT_NODE), c=optional(None), d=node("Bool", True)
    )
    events = create_events_df(spark, [compact, restyled(compact), None])
    assert rows(events.select("block_time", is_compact())) == [
        (0, True),
        (1, False),
        (2, False),
    ]


def test_malformed_payloads_are_distinguished_from_payloads_without_fields(spark):
    events = create_events_df(spark, [*MALFORMED_PAYLOADS, make_payload()])
    assert parse(events) == [None] * len(MALFORMED_PAYLOADS) + [[]]
    assert flatten.get_dropped_events(events).count() == events.count()
    assert flatten.with_fields(events).isEmpty()
    assert flatten.aggregate_payload_shapes(events).isEmpty()


def test_duplicate_json_key_uses_last_value(spark):
    payload = '{"value":{"fields":[{"name":"a","value":{"type":"Int","value":"1","value":"2"}}]}} '
    assert parse(create_events_df(spark, [payload])) == [[("a", "Int", "2")]]


def test_field_lookup_uses_last_exact_name_match(spark):
    payload = make_payload(
        ("a", INT_NODE),
        ("A", INT_NODE),
        ("a", optional(None)),
        ("ab", node("Int", "2")),
    )
    events = create_events_df(spark, [payload, restyled(payload)])
    fields = flatten.with_fields(events, small="a", big="A", longer="ab", absent="b")
    assert (
        rows(fields, "small", "big", "longer", "absent") == [(None, "1", "2", None)] * 2
    )


def test_field_addresses_exclude_overridden_and_nested_entries(spark):
    def make_address(value):
        return node("Address", value)

    flat = make_payload(
        ("a", make_address("overridden")),
        ("b", optional(make_address("0x01"))),
        ("a", INT_NODE),
        ("c", make_address("")),
        ("ab", make_address("0x01")),
        ("Address", node("String", "0x02")),
    )
    events = create_events_df(
        spark,
        [flat, restyled(flat), make_payload(a=node("Array", [make_address("0x03")]))],
    )
    assert rows(events.select(field_addresses())) == [([],), *[(["0x01", "0x01"],)] * 2]


def test_empty_string_is_packed_without_marker_only_when_optional(spark):
    empty_node = node("String", "")
    payload = make_payload(
        a=empty_node, b=optional(empty_node), c=optional(None), d=node("String", "*")
    )
    valid_events = flatten.get_valid_events(
        create_events_df(spark, [payload, restyled(payload)])
    )
    assert rows(valid_events.select(pack_values())) == [("*\t\t*\t*",)] * 2


def test_keep_nested_preserves_nested_values_as_json(spark):
    payload = make_payload(
        a=node("Bool", True),
        b=optional(node("Array", [INT_NODE])),
        c=optional(None),
        d=INT_NODE,
    )
    (entries,) = parse(create_events_df(spark, [payload]), keep_nested=True)
    assert [value for *_, value in entries] == [
        "true",
        '[{"type":"Int","value":"1"}]',
        None,
        "1",
    ]


def test_leaf_extraction_has_no_depth_or_size_limit(spark):
    nested_node = node("UInt256", 10**60)
    for _ in range(150):
        nested_node = node("Array", [nested_node])
    lone_surrogate_payload = json.dumps(
        json.loads(make_payload(s=node("Array", [node("String", "\ud800x")])))
    )
    leaves = explode_nested_leaves(
        create_events_df(spark, [make_payload(a=nested_node), lone_surrogate_payload])
    )
    assert rows(leaves, "leaf_path", "leaf_value") == [
        ("a" + "[0]" * 150, str(10**60)),
        ("s[0]", "?x"),
    ]


def test_payloads_exceeding_spark_parser_limits_preserve_fields_and_leaves(spark):
    def make_nested_json(depth):
        return (
            '{"type":"Array","value":[' * depth
            + '{"type":"Bool","value":true}'
            + "]}" * depth
        )

    duplicate_key_node = (
        '{"type":"Int", "value" : "1","x":[{"k":1,"k":2}],"value":"a\\":1,"}'
    )
    nodes = [
        make_nested_json(600),
        make_nested_json(12_000),
        f'{{"type":"Int","value":{"9" * 1_200}}}',
        f'{{"type":"Optional","value":{duplicate_key_node}}}',
    ]
    events = create_events_df(
        spark, [make_payload(a="@", b=INT_NODE).replace('"@"', text) for text in nodes]
    )
    flat_entry = ("b", "Int", "1")
    assert parse(events) == [[("a", "None", None), flat_entry]] * 3 + [
        [("a", "Int", 'a":1,'), flat_entry]
    ]
    assert rows(explode_nested_leaves(events), "leaf_path", "leaf_value") == [
        ("a", "9" * 1_200),
        ("a" + "[0]" * 600, "true"),
        ("a" + "[0]" * 12_000, "true"),
    ]


def test_duplicate_json_keys_are_detected_regardless_of_escaping(spark):
    inner_nodes = [
        r'{"type":"Int","value":"1","\u0076alue" :"2"}',
        r'{"\u0074ype":"String","value":"1","type":"Int","value":"2"}',
        r'{"a/b":0,"a\/b":0,"\"":0,"\u0022":0,"type":"Int","value":"2"}',
    ]
    raw_payloads = [
        make_payload(a=optional("@")).replace('"@"', inner) for inner in inner_nodes
    ]
    assert parse(create_events_df(spark, raw_payloads)) == [[("a", "Int", "2")]] * 3


def test_compact_and_reformatted_payloads_yield_same_leaves(spark):
    nodes = [
        node("Bool", False),
        optional(node("Bool", True)),
        node("None", "text"),
        INT_NODE,
    ]
    compact = [make_payload(x=value) for value in nodes]
    for raw_payloads in (compact, map(restyled, compact)):
        leaves = explode_nested_leaves(create_events_df(spark, raw_payloads))
        assert rows(leaves, "leaf_value") == [("false",), ("text",), ("true",)]


words = st.text('ab"\\{}[]:, \t\né', max_size=4) | st.sampled_from(
    ["Optional", "name", "value"]
)
flat_nodes = st.builds(
    node, words, words | st.text("ab", max_size=2) | st.booleans() | st.none()
)
nodes = st.recursive(flat_nodes, lambda inner: st.builds(optional, inner), max_leaves=2)
int_entries = st.tuples(st.sampled_from("ab"), st.builds(node, st.just("Int"), words))
complete_payloads = st.lists(int_entries | st.tuples(words, nodes), max_size=3).map(
    lambda e: make_payload(*e)
)
payloads = (
    complete_payloads
    | complete_payloads.map(restyled)
    | st.builds(lambda t, n: t[:n], complete_payloads, st.integers(0, 120))
)


def reference_parse_entries(payload):
    try:
        fields = json.loads(payload)["value"]["fields"]
    except ValueError:
        return None
    entries = []
    for field in fields:
        inner = (
            field["value"]["value"]
            if field["value"]["type"] == "Optional"
            else field["value"]
        )
        if isinstance(inner, dict) and isinstance(inner["value"], str):
            value = inner["value"].translate({9: " ", 10: " "}) or None
            entries.append((field["name"], inner["type"], value))
        else:
            entries.append((field["name"], "None", None))
    return entries


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(payloads, min_size=60, max_size=60))
def test_all_parsers_match_reference_json_parser(spark, raw_payloads):
    events = create_events_df(spark, raw_payloads)
    expected = [reference_parse_entries(text) for text in raw_payloads]
    assert parse(events) == expected
    expected_flags = [
        (index, entries is not None, bool(entries))
        for index, entries in enumerate(expected)
    ]
    assert (
        rows(events.select("block_time", is_readable(), is_valid_payload()))
        == expected_flags
    )
    expected_shapes = [
        entries and [(n, tag, v and "x") for n, tag, v in entries]
        for entries in expected
    ]
    assert parse(events.withColumn("payload", payload_shape())) == expected_shapes
    valid_rows = [(index, entries) for index, entries in enumerate(expected) if entries]
    expected_field_a = [
        (index, {n: v for n, _, v in entries}.get("a")) for index, entries in valid_rows
    ]
    assert (
        rows(flatten.with_fields(events, a="a"), "block_time", "a") == expected_field_a
    )
