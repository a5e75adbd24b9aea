"""Extract leaf values from nested payloads.

Payloads can contain arbitrarily deep nesting and arbitrarily large numbers, neither of which
Spark's JSON functions support. This module is pickled by value and runs on executors, so it must
not import the rest of the package.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa

_LEAVES_TYPE = pa.list_(
    pa.struct(
        [(name, pa.string()) for name in ("leaf_path", "leaf_type", "leaf_value")]
    )
)

_JSON_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\[\]{}]|[^\s,:\[\]{}"]++')

Leaf = tuple[str, str | None, str]


def _parse_json_iteratively(payload: str) -> Any:
    """Parse valid JSON without recursion, using a stack with one item list per open container."""
    stack: list[list[Any]] = [[]]
    for token in _JSON_TOKEN_PATTERN.findall(payload):
        if token in "[{":
            stack.append([])
        elif token in "]}":
            items = stack.pop()
            stack[-1].append(
                items if token == "]" else dict(zip(items[::2], items[1::2]))
            )
        else:
            stack[-1].append(json.loads(token, parse_int=str))
    return stack[0][0]


def _parse_json(payload: str) -> Any:
    try:
        return json.loads(payload, parse_int=str)
    except RecursionError:
        return _parse_json_iteratively(payload)


def _enumerate_objects(value: Any) -> list[tuple[int, dict[str, Any]]]:
    items = enumerate(value) if isinstance(value, list) else ()
    return [(index, item) for index, item in items if isinstance(item, dict)]


def _children(path: str, kind: Any, value: Any) -> list[tuple[str, Any]]:
    if kind == "Optional":
        return [(path, value)]
    if kind == "Array":
        return [(f"{path}[{index}]", item) for index, item in _enumerate_objects(value)]
    if kind == "Dictionary":
        return [
            (f"{path}[{index}].{part}", pair.get(part))
            for index, pair in _enumerate_objects(value)
            for part in ("key", "value")
        ]
    if kind == "Struct" and isinstance(value, dict):
        return [
            (f"{path}.{entry['name']}", entry.get("value"))
            for _, entry in _enumerate_objects(value.get("fields"))
            if isinstance(entry.get("name"), str)
        ]
    return []


def payload_leaves(payload: str, positions: list[int]) -> list[Leaf]:
    """Return string, boolean and integer leaves of a valid payload's entries at ``positions``."""
    entries = _parse_json(payload)["value"]["fields"]
    stack = [
        (entries[index]["name"], entries[index].get("value")) for index in positions
    ]
    leaves = []
    while stack:
        path, node = stack.pop()
        if not isinstance(node, dict):
            continue
        kind, value = node.get("type"), node.get("value")
        if isinstance(value, (str, bool)):
            text = value if isinstance(value, str) else str(value).lower()
            leaves.append((path, kind if isinstance(kind, str) else None, text))
        else:
            stack.extend(_children(path, kind, value))
    return leaves


def _to_arrow(rows: list[list[Leaf]]) -> pa.Array:
    try:
        return pa.array(rows, _LEAVES_TYPE)
    except UnicodeEncodeError:
        # JSON escapes can produce unpaired surrogates. Replace them with "?", as Spark does.
        def encode_leaf(leaf: Leaf) -> tuple[bytes | None, ...]:
            return tuple(text and text.encode(errors="replace") for text in leaf)

        return pa.array(
            [list(map(encode_leaf, leaves)) for leaves in rows], _LEAVES_TYPE
        )


def leaf_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the ``payload`` and ``positions`` columns with a ``leaves`` array column."""
    input_columns = ["payload", "positions"]
    for batch in batches:
        rows = list(
            map(
                payload_leaves,
                *(batch.column(name).to_pylist() for name in input_columns),
            )
        )
        yield batch.drop_columns(input_columns).append_column("leaves", _to_arrow(rows))
