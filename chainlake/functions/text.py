"""String helpers shared by logs, exports and generated SQL."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def hex_identifier(binary_id: Column | str) -> Column:
    """Encode a binary ID as lowercase hex without a prefix."""
    return F.lower(F.hex(binary_id))


def join_authorizers(accounts: Column | str) -> Column:
    """Join accounts in order with commas, skipping nulls. An empty list yields an empty string."""
    return F.concat_ws(",", accounts)


def split_authorizers(authorizers: Column | str = "authorizers") -> Column:
    """Split a comma-separated account list, dropping empty values. Null yields an empty array."""
    return F.array_remove(F.split(F.coalesce(authorizers, F.lit("")), ","), "")


def empty_as_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def replace_chars(text: Column | str, characters: str, replacement: str) -> Column:
    """Replace single characters. Unlike ``translate``, never decodes or copies unmatched text."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(replacement))
    return text


def trim_line_feeds(column: str) -> Column:
    """Cast the named string or binary column to string and strip trailing line feeds."""
    return F.expr(rf"trim(TRAILING '\n' FROM string({column}))")


def sanitize_tsv_cell(text: Column) -> Column:
    """Replace tabs and line breaks with spaces so that the text is safe in an unquoted TSV cell."""
    has_delimiter = text.contains("\t") | text.contains("\n") | text.contains("\r")
    return F.when(has_delimiter, replace_chars(text, "\t\n\r", " ")).otherwise(text)


def join_tsv_cells(cells: Column) -> Column:
    """Join an array of cells with tabs. Nulls become empty cells to preserve column positions."""
    return F.array_join(cells, "\t", "")


def strip_markers(text: Column | str) -> Column:
    """Remove all double quotes and asterisks to match the legacy export format."""
    return replace_chars(text, '"*', "")


def fill_template(template: str, **columns: Column) -> Column:
    """Substitute a column for each named placeholder in a ``str.format``-style template."""
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        parts += [F.lit(text), columns[name]] if name else [F.lit(text)]
    return F.concat(*parts)


def quote_identifier(name: Column | str, mark: str = '"') -> Column:
    """Quote a SQL identifier with ``mark``, escaping embedded quotes by doubling them."""
    return F.concat(F.lit(mark), replace_chars(name, mark, mark * 2), F.lit(mark))


def quote_name(name: str, mark: str = "`") -> str:
    """Quote a Python string like :func:`quote_identifier`, using Spark SQL backticks by default."""
    return mark + name.replace(mark, mark * 2) + mark


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
