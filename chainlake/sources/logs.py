"""Read and format raw logs: unquoted, headerless TSV with eight columns and one event per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.text import sanitize_tsv_cell, empty_as_null, join_tsv_cells
from chainlake.sources.tables import EVENT_COLUMNS

_OPTIONAL_COLUMNS = ("authorizers", "payload")


def read_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read a directory of ``YYYY-MM-DD.tsv`` log files as ``(file_date, line)`` rows."""
    lines = spark.read.text(log_dir, lineSep="\n", pathGlobFilter="????-??-??.tsv")
    file_date = F.substring("_metadata.file_name", 1, 10).cast("date")
    return lines.select(file_date.alias("file_date"), F.col("value").alias("line"))


def format_lines(events: DataFrame) -> DataFrame:
    """Format raw events as ``(file_date, line)``, sanitizing tabs and line breaks in cells."""
    cells = F.array(
        *(sanitize_tsv_cell(F.col(name).cast("string")) for name in EVENT_COLUMNS)
    )
    return events.select("file_date", join_tsv_cells(cells).alias("line"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, adding eight typed columns, ``cell_count`` and a rejection ``reason``.

    The reason is the first of ``cell_count``, ``empty_cell`` and ``bad_time`` that applies, or null
    for a valid line. The CSV reader is not used: it skips blank lines and cannot report a reason.
    """
    # Use a generator so that predicate pushdown cannot duplicate the split in downstream filters.
    split_lines = lines.select(
        "*", F.explode(F.array(F.split("line", "\t"))).alias("cells")
    )
    columns = {name: F.get("cells", index) for index, name in enumerate(EVENT_COLUMNS)}
    required_cells = F.array(
        *(columns[name] for name in EVENT_COLUMNS if name not in _OPTIONAL_COLUMNS)
    )
    reason = (
        F.when(F.size("cells") != len(EVENT_COLUMNS), "cell_count")
        .when(F.array_contains(required_cells, ""), "empty_cell")
        .when(~columns["block_time"].rlike(r"\A[0-9]{1,10}\z"), "bad_time")
    )
    return split_lines.withColumns(
        {
            **columns,
            **{name: empty_as_null(columns[name]) for name in _OPTIONAL_COLUMNS},
            "block_time": columns["block_time"].try_cast("bigint"),
            "cell_count": F.size("cells"),
            "reason": reason,
        }
    ).drop("cells")


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Return well-formed lines as raw events with ``file_date``. Payloads are not validated."""
    return (
        parse_lines(lines).filter("reason IS NULL").select("file_date", *EVENT_COLUMNS)
    )
