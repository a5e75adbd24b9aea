"""Parse the self-describing JSON in a ``payload`` column.

A payload lists *entries* under ``value.fields``::

    {"type":"Event","value":{"id":"...","fields":[
        {"name":"price","value":{"type":"UFix64","value":"7.25000000"}}, ...]}}

It is *readable* if it is well-formed JSON and that list contains only objects with a string name,
and *valid* if the list is also non-empty. Each entry is parsed into a struct:

``name``      its name, unchanged
``optional``  whether its outer type is ``Optional``, which is unwrapped exactly once
``tag``       the (unwrapped) type if the value is a JSON string, otherwise ``None``
``value``     that string with tabs and line feeds replaced by spaces; null if empty or not a string
``empty``     whether the value was the empty string

Entries may have duplicate names. A *field* is the last entry with a given name.

Parsing dominates the cost of nearly every job, so there are two equivalent parsers. About 90% of
payloads take the ``compact`` fast path; the rest fall back to ``general`` at three times the cost.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainlake.functions.column_types import sql_types
from chainlake.functions.payload import compact, general
from chainlake.functions.text import sql_literal

NULL_MARKER = "*"

# Matches a `value` key with a non-empty, well-formed string.
_UNESCAPED = r'[^"\\\p{Cntrl}]*'
_ESCAPE = r'\\(?:["\\/bfnrt]|u\p{XDigit}{4})'
_STRING_VALUE = rf'"value": ?"(?!"){_UNESCAPED}(?:{_ESCAPE}{_UNESCAPED})*+"'


def _dispatch_by_format(compact_sql: str, general_sql: str) -> Column:
    return F.expr(f"if({compact.IS_COMPACT}, {compact_sql}, {general_sql})")


def payload_entries(keep_nested: bool = False) -> Column:
    """Return the entries of the ``payload`` column in order, or null if it is unreadable.

    With ``keep_nested``, non-null, non-string values are serialized as JSON. That JSON is lossy
    for payloads that exceed the limits of Spark's parser; see ``outsized``.
    """
    if keep_nested:
        return F.expr(general.entries(keep_nested))
    return _dispatch_by_format(compact.entries(), general.entries())


def payload_fields(field_names: Mapping[str, str]) -> Column:
    """Extract selected fields from the ``payload`` column without unpacking the other entries.

    ``field_names`` maps output aliases to field names. The result is an array suitable for
    ``inline``: it contains one struct of values if the payload is valid and is empty otherwise.
    """

    def struct_sql(value_sql: Callable[[str], str]) -> str:
        args = (
            f"{sql_literal(alias)}, {value_sql(name)}"
            for alias, name in field_names.items()
        )
        return f"named_struct({', '.join(args)})"

    valid_entries = f"filter(array({general.entries()}), parsed -> size(parsed) > 0)"
    return _dispatch_by_format(
        f"array({struct_sql(compact.value_of)})",
        f"transform({valid_entries}, kept -> {struct_sql(partial(general.value_of, parsed='kept'))})",
    )


def field_addresses() -> Column:
    """Return the non-null values of the ``payload`` column's fields that are tagged ``Address``."""
    return _dispatch_by_format(
        compact.tagged_values_sql("Address"), general.values_tagged("Address")
    )


def is_compact() -> Column:
    """Check whether the ``payload`` column is in compact format, which implies that it is valid."""
    return _dispatch_by_format("true", "false")


def is_readable() -> Column:
    """Check whether the ``payload`` column is readable, without parsing compact payloads."""
    return _dispatch_by_format("true", f"{general.entries()} IS NOT NULL")


def is_valid_payload() -> Column:
    """Check whether the ``payload`` column is readable and has at least one entry."""
    return _dispatch_by_format(
        "true", f"coalesce(array_size({general.entries()}), 0) > 0"
    )


def payload_shape() -> Column:
    """Replace each non-empty string value in the ``payload`` column with a placeholder.

    Readability, names, tags and nulls are preserved, and most payloads of a type become identical.
    """
    return F.regexp_replace("payload", _STRING_VALUE, '"value":"x"')


def deduplicate_entries(entries_col: str = "entries") -> Column:
    """Deduplicate entries by name, keeping the last occurrence."""
    return F.expr(general.deduplicate_entries_sql(entries_col))


def field_map(entries_col: str = "entries") -> Column:
    """Return a map of field names to values."""
    return F.transform(
        F.array(deduplicate_entries(entries_col)),
        lambda fields: F.map_from_arrays(fields["name"], fields["value"]),
    )[0]


def pack_values(entries_col: str = "entries") -> Column:
    """Join all entry values into a tab-delimited string, encoding nulls as asterisks.

    As an exception, an ``Optional`` containing an empty string is written as an empty string.
    """

    def format_value(entry: Column) -> Column:
        return F.when(entry["optional"] & entry["empty"], "").otherwise(entry["value"])

    return F.array_join(F.transform(entries_col, format_value), "\t", NULL_MARKER)


def signature(names_col: str, tags_col: str) -> Column:
    """Return a payload's schema as tab-delimited ``{"name": "SQL type"}`` pairs."""

    def format_field(name: Column, col_type: Column) -> Column:
        return F.concat(F.lit('{"'), name, F.lit('": "'), col_type, F.lit('"}'))

    return F.array_join(F.zip_with(names_col, sql_types(tags_col), format_field), "\t")
