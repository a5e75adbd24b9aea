"""Tests for schema inference, naming, typed tables and table definitions."""

from decimal import Decimal
from random import Random

import pytest

from chainlake.functions.column_types import sql_type
from chainlake.operators import naming, schemas
from chainlake.operators.flatten import get_valid_events, aggregate_payload_shapes
from tests.builders import DAY_1, make_event, create_df, node, optional, make_payload
from tests.support import rows

TEXT_TYPE = "VARCHAR(65535)"

TYPE_MERGE_CASES = {
    ("None", "UInt32"): "INT8",
    ("UInt8", "Int64", "Word16"): "INT8",
    ("Int8", "UInt256"): "NUMERIC(38, 0)",
    ("Address", "None"): "CHAR(18)",
    ("UInt8", "Address"): TEXT_TYPE,
    ("UInt8", "UFix64"): TEXT_TYPE,
    ("Fix64", "UFix64"): TEXT_TYPE,
    ("UInt8", "Mystery"): TEXT_TYPE,
    ("None",): TEXT_TYPE,
}

# (type tag, input string, expected cast value or failure reason)
CAST_CASES = [
    ("UInt64", "18446744073709551615", Decimal("18446744073709551615")),
    ("UFix64", "184467440737.09551615", Decimal("184467440737.09551615")),
    ("Fix64", "-92233720368.54775808", Decimal("-92233720368.54775808")),
    ("UInt8", "-32768", -32768),
    ("Int", "0" * 50 + "7", 7),
    ("Int64", "0" * 50 + "7", 7),
    ("UInt128", "340282366920938463463374607431768211455", "out_of_range"),
    ("Int16", "32768", "out_of_range"),
    ("Fix64", "100000000000", "out_of_range"),
    ("Int", "1.5", "malformed"),
    ("Int32", " 1", "malformed"),
    ("Int32", "1\r", "malformed"),
    ("UFix64", "1e3", "malformed"),
    ("UFix64", "0.123456789", "malformed"),
]


def test_type_tags_are_widened_to_common_type(spark):
    def make_tagged_payload(tag):
        return make_payload(x=optional(None) if tag == "None" else node(tag, "1"))

    events = [
        make_event(",".join(tags), make_tagged_payload(tag))
        for tags in TYPE_MERGE_CASES
        for tag in tags
    ]
    resolved = schemas.resolve_schemas(
        aggregate_payload_shapes(create_df(spark, events, "raw_events"))
    )
    actual_types = dict(rows(resolved.select("event_type", sql_type())))
    assert actual_types == {
        ",".join(tags): expected_type
        for tags, expected_type in TYPE_MERGE_CASES.items()
    }


def test_column_names_are_unique_and_do_not_collide_with_envelope_columns(spark):
    expected = {
        "ID": "ID",
        "PAYER": "newPAYER",
        "authorizers": "authorizers",
        "date": "newdate",
        "id": "id_2",
        "id_2": "id_2_2",
        "newdate": "newdate_2",
        "time": "time",
    }
    duplicated_rows = [("T", name) for name in expected] * 2
    fields = create_df(spark, duplicated_rows, "event_type string, field_name string")
    assert (
        dict(rows(naming.with_column_names(fields), "field_name", "column_name"))
        == expected
    )


def assign_names_sequentially(event_types):
    expected, used_names = {}, set()
    for event_type in sorted(event_types):
        base = event_type.replace(".", "_")
        candidates = (
            base if n == 1 else f"{base}_{n}" for n in range(1, len(event_types) + 2)
        )
        expected[event_type] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(expected[event_type].lower())
    return expected


def test_table_names_match_sequential_assignment(spark):
    rng = Random(5)
    event_types = {
        "".join(rng.choices(["a", "A", ".2", "_2", "_3", "."], k=4)) for _ in range(400)
    }
    result = naming.table_names(
        create_df(spark, [(t,) for t in event_types], "event_type string")
    )
    assert dict(rows(result)) == assign_names_sequentially(event_types)


def test_simple_name_collisions_are_resolved_without_sequential_pass(
    spark, monkeypatch
):
    original_with_suffixes = naming._with_suffixes
    monkeypatch.setattr(
        naming, "_with_suffixes", lambda df: original_with_suffixes(df.filter("false"))
    )
    event_types = [
        "a.b",
        "A.b",
        "a_b",
        "A.B",
        "c",
        "c.2",
        "C.2",
        "c.3",
        "C_3",
        "d.2",
        "d.2.2",
    ]
    result = naming.table_names(
        create_df(spark, [(t,) for t in event_types], "event_type string")
    )
    assert dict(rows(result)) == assign_names_sequentially(event_types)


@pytest.mark.parametrize("clash", [["t.7"], ["t", "T"]])
def test_single_collision_is_resolved_among_many_suffixed_names(spark, clash):
    event_types = [*(f"T.{suffix}" for suffix in range(100_000)), *clash]
    result = naming.table_names(
        create_df(spark, [(t,) for t in event_types], "event_type string")
    ).toArrow()
    assert dict(zip(*result.to_pydict().values())) == assign_names_sequentially(
        event_types
    )


def test_existing_table_names_are_preserved(spark):
    assignments = [("A_b.c", "A_b_c"), ("A.b.c", None)]
    event_types = create_df(spark, assignments, "event_type string, table_name string")
    assert dict(rows(naming.table_names(event_types))) == {
        "A_b.c": "A_b_c",
        "A.b.c": "A_b_c_2",
    }


def daily_schema(spark):
    return create_df(
        spark,
        [
            (DAY_1, "A.B", "A_B", 1, 'a"b`c', "UFix64"),
            (DAY_1, "A.B", "A_B", 0, "id", "UInt64"),
        ],
        "file_date date, event_type string, table_name string, ordinal int, column_name string, "
        "tag string",
    )
