"""Event table column types and their mapping from payload type tags."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainlake.functions.text import sql_literal

NO_TAG = "None"

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_FIXED_POINT_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,8})?\z"


@dataclass(frozen=True)
class ColumnType:
    """A payload column's type in the warehouse and in Spark.

    ``tags`` are the payload tags mapped to this type; the first is the canonical registry tag.
    ``pattern`` is the regex a value must match to be cast, or None if any string is accepted.
    """

    sql: str
    spark: str
    pattern: str | None
    tags: tuple[str, ...]

    def cast_sql(self, value: str) -> str:
        """Build SQL that strictly casts the string expression ``value``, yielding null on failure.

        A bare ``try_cast`` would trim spaces, accept exponents and drop extra decimal places.
        """
        if self.pattern is None:
            return value
        return f"try_cast(if({self.matches_sql(value)}, {value}, NULL) AS {self.spark})"

    def matches_sql(self, value: str) -> str:
        """Build SQL that checks whether ``value`` matches this type's format, ignoring range."""
        return f"{value} RLIKE {sql_literal(self.pattern)}" if self.pattern else "true"


# Column types and their payload type tags. Integers come first, narrowest to widest.
SMALLINT = ColumnType(
    "INT2", "smallint", _INTEGER_PATTERN, ("Int16", "Int8", "UInt8", "Word8")
)
INTEGER = ColumnType("INT4", "int", _INTEGER_PATTERN, ("Int32", "UInt16", "Word16"))
BIGINT = ColumnType("INT8", "bigint", _INTEGER_PATTERN, ("Int64", "UInt32", "Word32"))
WIDE_INTEGER = ColumnType(
    "NUMERIC(38, 0)",
    "decimal(38,0)",
    _INTEGER_PATTERN,
    ("Int", "Int128", "Int256", "UInt", "UInt64", "UInt128", "UInt256", "Word64"),
)
FIXED = ColumnType("NUMERIC(19,8)", "decimal(19,8)", _FIXED_POINT_PATTERN, ("Fix64",))
UNSIGNED_FIXED = ColumnType(
    "NUMERIC(20,8)", "decimal(20,8)", _FIXED_POINT_PATTERN, ("UFix64",)
)
ADDRESS = ColumnType("CHAR(18)", "string", None, ("Address",))
TEXT = ColumnType("VARCHAR(65535)", "string", None, ("String", "Character"))

INTEGER_TYPES = (SMALLINT, INTEGER, BIGINT, WIDE_INTEGER)
COLUMN_TYPES = (*INTEGER_TYPES, FIXED, UNSIGNED_FIXED, ADDRESS, TEXT)
TEXT_LIMIT_BYTES = 65_535


@dataclass(frozen=True)
class EnvelopeColumn:
    """A column common to all event tables, with its source event column."""

    name: str
    source: str
    sql: str
    spark: str
    required: bool = True

    @property
    def lasting_sql(self) -> str:
        """The ``sql`` type, with epoch seconds widened to avoid the year 2038 overflow."""
        return BIGINT.sql if self.spark == BIGINT.spark else self.sql


# The seven leading columns of every event table, in order.
ENVELOPE = (
    EnvelopeColumn("Date", "event_date", "DATE", "date"),
    EnvelopeColumn("Timestamp", "block_time", "INT4", "bigint"),
    EnvelopeColumn("BlockID", "block_id", "VARCHAR(128)", "string"),
    EnvelopeColumn("TxID", "tx_id", "TEXT", "string"),
    EnvelopeColumn("Proposer", "proposer", "CHAR(16)", "string"),
    EnvelopeColumn("Payer", "payer", "CHAR(16)", "string"),
    EnvelopeColumn("Authorizer", "authorizers", "TEXT", "string", required=False),
)


def get_column_type(tag: str) -> ColumnType:
    """Return the column type for a tag, defaulting to text for unknown tags."""
    return next((col_type for col_type in COLUMN_TYPES if tag in col_type.tags), TEXT)


def byte_limit(warehouse_type: str) -> int:
    """Return the maximum string length of a warehouse type, in UTF-8 bytes."""
    length_match = re.fullmatch(r"(?:VAR)?CHAR\((\d+)\)", warehouse_type)
    return int(length_match[1]) if length_match else TEXT_LIMIT_BYTES


def build_tag_case_sql(tag: str, branch_sql: Callable[[ColumnType], str]) -> str:
    """Build a SQL CASE that maps the expression ``tag`` to ``branch_sql(column type)``."""
    branches = " ".join(
        f"WHEN {tag} IN ({', '.join(map(sql_literal, col_type.tags))}) THEN {branch_sql(col_type)}"
        for col_type in COLUMN_TYPES
        if col_type is not TEXT
    )
    return f"CASE {branches} ELSE {branch_sql(TEXT)} END"


def sql_type(tag_col: str = "tag") -> Column:
    """Return the warehouse type for the tag in ``tag_col``."""
    return F.expr(
        build_tag_case_sql(tag_col, lambda col_type: sql_literal(col_type.sql))
    )


def sql_types(tags_col: str) -> Column:
    """Return the warehouse type for each tag in the array column ``tags_col``."""
    case_sql = build_tag_case_sql("one_tag", lambda col_type: sql_literal(col_type.sql))
    return F.expr(f"transform({tags_col}, one_tag -> {case_sql})")


def spark_type(tag_col: str = "tag") -> Column:
    """Return the Spark type name for the tag in ``tag_col``."""
    return F.expr(
        build_tag_case_sql(tag_col, lambda col_type: sql_literal(col_type.spark))
    )


def merge_tags(tag_col: str = "tag") -> Column:
    """Aggregate a field's tags into one tag whose column type is compatible with all of them.

    ``None`` tags are ignored. A single type is preserved, mixed integer types are promoted to the
    widest, and any other mix falls back to text. The merge is associative and commutative.
    """
    rank = build_tag_case_sql(
        tag_col, lambda col_type: str(COLUMN_TYPES.index(col_type))
    )
    known_rank = f"if({tag_col} = '{NO_TAG}', NULL, {rank})"
    canonical_tags = ", ".join(
        sql_literal(col_type.tags[0]) for col_type in COLUMN_TYPES
    )
    return F.expr(f"""
        CASE WHEN max({known_rank}) IS NULL THEN '{NO_TAG}'
             WHEN max({known_rank}) < {len(INTEGER_TYPES)} OR max({known_rank}) = min({known_rank})
             THEN array({canonical_tags})[max({known_rank})]
             ELSE '{TEXT.tags[0]}' END""")


def build_type_check_sql(value: str, tag: str) -> str:
    """Build SQL to validate a value for its tag: ``malformed``, ``out_of_range`` or null if OK."""

    def reject_reason_sql(col_type: ColumnType) -> str:
        return f"""CASE WHEN NOT {col_type.matches_sql(value)} THEN 'malformed'
                        WHEN try_cast({value} AS {col_type.spark}) IS NULL THEN 'out_of_range' END"""

    return f"if({value} IS NULL, NULL, {build_tag_case_sql(tag, reject_reason_sql)})"
