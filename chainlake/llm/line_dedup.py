"""Remove boilerplate lines that occur on many distinct sites.

A line repeated within one site is treated as content. A line shared by many sites is boilerplate,
such as a cookie notice, share button or licence footer. Lines are split on line feeds, trimmed of
spaces, tabs and carriage returns, and compared by 64-bit hash. Blank lines are never boilerplate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.llm.joins import update_from_lookup, small_side
from chainlake.operators.joins import aggregate_joined
from chainlake.storage.scratch import ScratchDir, materialize

MIN_SITES = 10

# A sketch uses 2 ** SKETCH_BITS registers once it switches from sparse to dense mode.
SKETCH_BITS = 10

# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 6


def _hash_line(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _document_key() -> Column:
    """Hash the id together with the text so that heavily duplicated texts do not cause key skew."""
    return F.xxhash64("doc_id", "text")


def extract_line_occurrences(
    documents: DataFrame, site_col: str = "source"
) -> DataFrame:
    """Return each non-blank line's ``line_hash`` with its document ``key`` and hashed ``site``."""
    hashed_docs = documents.select(
        _document_key().alias("key"),
        F.when(F.col(site_col).isNotNull(), F.xxhash64(site_col)).alias("site"),
        F.array_distinct(F.transform(F.split("text", "\n"), _hash_line)).alias(
            "hashes"
        ),
    )
    lines = hashed_docs.select(
        "key", "site", F.explode_outer("hashes").alias("line_hash")
    )
    return lines.filter(F.col("line_hash").isNotNull())


def build_site_sketches(occurrences: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the sites for each ``line_hash``.

    Sketches are partially aggregated within each task and then merged, so even a line that occurs
    in every document shuffles only one small row per task.
    """
    return occurrences.groupBy("line_hash").agg(
        F.hll_sketch_agg("site", bits).alias("sketch")
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, bits: int = SKETCH_BITS
) -> DataFrame:
    """Return ``line_hash`` and ``n_sites`` for lines that occur on at least ``min_sites`` sites.

    Sketch estimates are used for lines well above or below the threshold. Borderline lines are
    counted exactly and flagged with ``is_exact``.
    """
    margin = 1 + math.ceil(min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**bits))
    n_sites = F.col("n_sites")
    estimates = materialize(
        build_site_sketches(occurrences, bits)
        .select("line_hash", F.hll_sketch_estimate("sketch").alias("n_sites"))
        .filter(n_sites >= min_sites - margin)
    )
    is_borderline = n_sites <= min_sites + margin
    borderline_hashes = small_side(estimates.filter(is_borderline).select("line_hash"))
    exact_counts = aggregate_joined(
        occurrences.join(borderline_hashes, "line_hash"),
        ["line_hash"],
        F.count_distinct("site").alias("n_sites"),
    )
    return (
        estimates.filter(~is_borderline)
        .withColumn("is_exact", F.lit(False))
        .unionByName(
            exact_counts.filter(n_sites >= min_sites).withColumn(
                "is_exact", F.lit(True)
            )
        )
    )


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove from ``text`` every line that occurs on at least ``min_sites`` distinct sites.

    All input rows, including duplicates, are returned with ``n_lines`` (the original line count)
    and ``n_removed``. Remaining lines keep their order and exact text. A null text stays null and
    has zero lines; a text with all lines removed becomes empty. Null sites are not counted, but
    their documents are still cleaned. Detection shuffles only hashes, and removal shuffles the
    texts at most once.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    with ScratchDir(documents.sparkSession) as scratch:
        occurrences = scratch.hold(extract_line_occurrences(documents, site_col))
        boilerplate = scratch.hold(
            find_boilerplate_lines(occurrences, min_sites, bits).select("line_hash")
        )
        removals = materialize(
            occurrences.join(small_side(boilerplate), "line_hash")
            .groupBy("key")
            .agg(F.collect_set("line_hash").alias("removed"))
        )
    lines = F.split("row.text", "\n")

    def should_keep_line(line: Column) -> Column:
        return ~F.coalesce(F.array_contains("removed", _hash_line(line)), F.lit(False))

    n_lines = F.coalesce(F.regexp_count("row.text", F.lit("\n")) + 1, F.lit(0)).cast(
        "long"
    )
    cleaned_docs = update_from_lookup(
        documents,
        _document_key(),
        removals,
        {"text": F.filter(lines, should_keep_line), "n_lines": n_lines},
    )
    return cleaned_docs.withColumns(
        {
            "text": F.array_join("text", "\n"),
            "n_removed": F.col("n_lines") - F.coalesce(F.array_size("text"), F.lit(0)),
        }
    )
