"""SQL that shrinks a well-formed ``payload`` rejected by Spark's JSON parser, keeping every entry.

The parser is limited to 1,000 nesting levels and 1,000 digits, and rejects duplicate keys within a
value. Anyone can emit such an event, and its flat fields must still be extracted. This fallback
runs only for payloads that fail to parse.
"""

from __future__ import annotations

from chainlake.functions.text import sql_literal

# Nesting depth of the node inside an entry's `Optional`. Field values never occur any deeper.
_MAX_DEPTH = 6

_SPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SCALAR = rf"{_STRING}|true|false|null|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Matches a key with its colon, a scalar, or any other non-whitespace character.
_TOKEN = rf"{_STRING}{_SPACE}:|{_SCALAR}|[^ \t\n\r]"

# JSON grammar as three-character transitions: innermost open bracket, previous token, next token.
# `k` is a key, `v` is a scalar, and `^` means no open bracket or no previous token.
_VALID_TOKEN_TRANSITIONS = "|".join(
    (
        r"(?:.[k^]|\[[\[,])[v\[{]",
        r"\{[{,]k",
        r"[\[{][v\]}],",
        r"\[[v\]}\[]\]",
        r"\{[v\]}{]\}",
    )
)

# Matches a scalar member whose key recurs later in the object. Group 2 preserves any other string.
_DUPLICATE_KEY_PATTERN = rf"({_STRING}):(?:{_SCALAR}),(?=(?:(?!\1){_STRING}:(?:{_SCALAR}),)*+\1:)|({_STRING})"


def shrink_payload_sql() -> str:
    """Build SQL that nulls deeply nested values, zeroes numbers and deduplicates each node's keys.

    The payload is validated token by token, and the result is null if it is not well-formed JSON.
    """
    raw_key = "trim(TRAILING ' \\t\\n\\r:' FROM token)"
    # The same key can be escaped in different ways, so normalize it through the JSON parser.
    normalized_key = f"coalesce(to_json(try_parse_json({raw_key})), {raw_key})"
    tokens = f"""transform(regexp_extract_all(payload, {sql_literal(_TOKEN)}, 0), token -> CASE
        WHEN token IN ('{{', '}}', '[', ']', ',') THEN named_struct('kind', token, 'text', token)
        WHEN token RLIKE '^-?[0-9]' THEN named_struct('kind', 'v', 'text', '0')
        WHEN length(token) = 1 THEN named_struct('kind', '!', 'text', '')
        WHEN endswith(token, ':')
        THEN named_struct('kind', 'k', 'text', {normalized_key} || ':')
        ELSE named_struct('kind', 'v', 'text', token) END)"""
    next_state = f"""if(
        concat(left(state.brackets, 1), state.kind, next.kind) RLIKE {sql_literal(_VALID_TOKEN_TRANSITIONS)},
        named_struct(
            'brackets', CASE WHEN next.kind IN ('{{', '[') THEN next.kind || state.brackets
                             WHEN next.kind IN ('}}', ']') THEN substring(state.brackets, 2)
                             ELSE state.brackets END,
            'kind', next.kind,
            'text', state.text || CASE
                WHEN octet_length(state.brackets) <= {_MAX_DEPTH} THEN next.text
                WHEN octet_length(state.brackets) > {_MAX_DEPTH + 1} THEN ''
                WHEN next.kind IN ('{{', '[') THEN 'null'
                ELSE next.text END),
        NULL)"""
    result = f"regexp_replace(state.text, {sql_literal(_DUPLICATE_KEY_PATTERN)}, {sql_literal('$2')})"
    return f"""aggregate(
        {tokens},
        named_struct('brackets', '^', 'kind', '^', 'text', ''),
        (state, next) -> {next_state},
        state -> if(state.brackets = '^', {result}, NULL))"""
