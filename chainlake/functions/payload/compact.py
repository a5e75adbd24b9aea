"""Fast-path parser: SQL expressions that parse a compact ``payload`` with string functions.

A payload is *compact* if it uses the chain's native serialization (no whitespace, fixed key order)
and has at least one entry, no nested values and only plain text. In that format, every quote starts
or ends a string, and every closing brace ends an object. The parsing expressions rely on this, so
they are correct only where :data:`IS_COMPACT` is true.
"""

from __future__ import annotations

import re

from chainlake.functions.column_types import NO_TAG
from chainlake.functions.text import sql_literal

# Text without quotes, backslashes, closing braces or control characters.
_PLAIN_TEXT = r'[^"\\}\x00-\x1f]*'
_STRING = f'"{_PLAIN_TEXT}"'

_FLAT_NODE = rf'\{{"type":(?!"Optional"){_STRING},"value":(?:{_STRING}|true|false)\}}'
_OPTIONAL_NODE = rf'\{{"type":"Optional","value":(?:null|{_FLAT_NODE})\}}'
_ENTRY = rf'\{{"name":{_STRING},"value":(?:{_FLAT_NODE}|{_OPTIONAL_NODE})\}}'
_PAYLOAD = rf'\A\{{"type":"Event","value":\{{"id":{_STRING},"fields":\[{_ENTRY}(?:,{_ENTRY})*+\]\}}\}}\z'

IS_COMPACT = f"payload RLIKE {sql_literal(_PAYLOAD)}"

# An entry from its name to its first closing brace: `price","value":{"type":"Int","value":"7"`.
_ENTRY_FRAGMENT = r'\{"name":"([^}]*)'


def _quoted_string_from_end_sql(n: int) -> str:
    """Build SQL for the string that starts at the ``n``-th quote from the end of ``piece``."""
    return f"""substring_index(substring_index(piece, '"', -{n}), '"', 1)"""


def entries() -> str:
    """Build SQL that parses the payload's entries."""
    is_string = """endswith(piece, '"')"""
    is_empty = """endswith(piece, '""')"""
    return f"""transform(regexp_extract_all(payload, {sql_literal(_ENTRY_FRAGMENT)}), piece -> named_struct(
        'name', substring_index(piece, '"', 1),
        'optional', contains(piece, '{{"type":"Optional"'),
        'tag', if({is_string}, {_quoted_string_from_end_sql(6)}, '{NO_TAG}'),
        'value', if({is_string} AND NOT {is_empty}, {_quoted_string_from_end_sql(2)}, NULL),
        'empty', {is_empty}))"""


def _string_node_pattern(tag_pattern: str) -> str:
    """Build a regex for the text after an entry's name that captures its non-empty string value."""
    optional_prefix = r'(?:\{"type":"Optional","value":)?'
    return rf',"value":{optional_prefix}\{{"type":"{tag_pattern}","value":"([^"]+)"'


def value_of(name: str) -> str:
    """Build SQL for the value of the last entry named ``name``, or null if there is no value."""
    if not re.fullmatch(_PLAIN_TEXT, name):
        return "CAST(NULL AS string)"
    pattern = rf'\{{"name":"{re.escape(name)}"(?:{_string_node_pattern(_PLAIN_TEXT)})?'
    last_match = f"slice(regexp_extract_all(payload, {sql_literal(pattern)}), -1, 1)"
    return f"get(array_remove({last_match}, ''), 0)"


def tagged_values_sql(tag: str) -> str:
    """Build SQL for the non-null values tagged ``tag``, using only the last entry for each name."""
    pattern = rf'(?s)\{{"name":({_STRING}){_string_node_pattern(re.escape(tag))}(?!.*\{{"name":\1)'
    return f"regexp_extract_all(payload, {sql_literal(pattern)}, 2)"
