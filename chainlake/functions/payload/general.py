"""Fallback parser: SQL expressions that parse any ``payload`` with Spark's JSON parser."""

from __future__ import annotations

from chainlake.functions.column_types import NO_TAG
from chainlake.functions.payload import outsized
from chainlake.functions.text import sql_literal

# Names and values are variants, because a string column cannot distinguish `true` from `"true"`.
_DOCUMENT_SCHEMA = (
    "value struct<fields: array<"
    "struct<name: variant, value: struct<type: string, value: variant>>>>"
)

# The parser ignores trailing content, so wrap the payload in an array with its hash as a sentinel.
# The hash is the second element only if the payload ends cleanly; no payload contains its own hash.
_IS_VALID_JSON = """
    md5(payload) = try_variant_get(
        try_parse_json(concat('[', payload, ',"', md5(payload), '"]')), '$[1]', 'string')"""

# The type and content of an item's node, after unwrapping an `Optional`.
_IS_OPTIONAL = "item.value.type <=> 'Optional'"
_INNER_TYPE = "try_variant_get(item.value.value, '$.type', 'string')"
_TYPE = f"if({_IS_OPTIONAL}, {_INNER_TYPE}, item.value.type)"
_CONTENT = f"if({_IS_OPTIONAL}, try_variant_get(item.value.value, '$.value'), item.value.value)"


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _json_string_sql(variant: str) -> str:
    """Build SQL for a variant's string value. Other JSON types fail the binary cast to give null."""
    return f"string(try_cast({variant} AS binary))"


def _entry_sql(keep_nested: bool) -> str:
    """Build SQL that converts the parsed array element ``item`` to an entry struct."""
    value = "if(text = '', NULL, replace(replace(text, '\\t', ' '), '\\n', ' '))"
    if keep_nested:
        as_json = f"if(is_variant_null({_CONTENT}), NULL, to_json({_CONTENT}))"
        value = f"if(text IS NULL, {as_json}, {value})"
    entry = f"""named_struct(
        'name', {_json_string_sql("item.name")},
        'optional', {_IS_OPTIONAL},
        'tag', coalesce(if(text IS NULL, NULL, {_TYPE}), '{NO_TAG}'),
        'value', {value},
        'empty', text <=> '')"""
    return _let("text", _json_string_sql(_CONTENT), entry)


def entries(keep_nested: bool = False) -> str:
    """Build SQL that parses the payload's entries, yielding null if it is unreadable."""
    valid_json = f"if({_IS_VALID_JSON}, payload, {outsized.shrink_payload_sql()})"
    items = f"from_json({valid_json}, '{_DOCUMENT_SCHEMA}').value.fields"
    return _let(
        "found",
        f"transform({items}, item -> {_entry_sql(keep_nested)})",
        "if(forall(found, one -> one.name IS NOT NULL), found, NULL)",
    )


def deduplicate_entries_sql(parsed: str) -> str:
    """Build SQL that deduplicates the ``parsed`` entries by name, keeping the last occurrence."""
    later_names = f"slice({parsed}.name, place + 2, size({parsed}))"
    return f"""
        if(size(array_distinct({parsed}.name)) = size({parsed}),
           {parsed},
           filter({parsed}, (entry, place) -> NOT array_contains({later_names}, entry.name)))"""


def value_of(name: str, parsed: str) -> str:
    """Build SQL that looks up the value of the field ``name`` in the ``parsed`` entries."""
    return f"try_element_at(filter({parsed}, one -> one.name = {sql_literal(name)}), -1).value"


def values_tagged(tag: str) -> str:
    """Build SQL for the non-null values of the payload's fields tagged ``tag``."""
    fields = _let("parsed", entries(), deduplicate_entries_sql("parsed"))
    return f"filter({fields}, one -> one.tag = {sql_literal(tag)} AND one.value IS NOT NULL).value"
