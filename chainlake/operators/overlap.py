"""Exact overlaps between sets represented as distinct ``(owner, member)`` rows.

Sets are never collected into one row, and no single task generates all owner pairs for a member.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.operators.joins import join_summary, tiled_join
from chainlake.operators.ordered import number_rows
from chainlake.storage.scratch import materialize

_WORD_BITS = 64


def _add_column_suffix(
    df: DataFrame, suffix: str, join_key: str | None = None
) -> DataFrame:
    return df.toDF(
        *(name if name == join_key else f"{name}_{suffix}" for name in df.columns)
    )


def _jaccard() -> Column:
    return F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))


def _normalize_pair_order(pairs: DataFrame, *measures: Column | str) -> DataFrame:
    owner_cols = ("owner_a", "owner_b")
    return pairs.select(
        F.least(*owner_cols).alias("owner_a"),
        F.greatest(*owner_cols).alias("owner_b"),
        *measures,
    )


def find_similar_sets(memberships: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all owner pairs whose sets have a Jaccard similarity of at least ``threshold``.

    Uses prefix filtering (Xiao et al., "Efficient similarity joins for near duplicate
    detection", 2008). With members sorted by ascending frequency, two similar sets must share a
    member in their prefixes, so frequent members never generate candidates. Candidates are then
    verified with exact counts. ``memberships`` is read several times and should be materialized.
    """
    set_sizes = memberships.groupBy("owner").agg(F.count("*").alias("size"))
    frequencies = memberships.groupBy("member").agg(F.count("*").alias("owners"))
    enriched = join_summary(
        join_summary(memberships, set_sizes, ["owner"]), frequencies, ["member"]
    )
    ranked = number_rows(enriched, ["owner"], ["owners", "member"], "rank").filter(
        "owners > 1"
    )

    def select_prefix(min_overlap: Fraction, side: str) -> DataFrame:
        """Select each set's prefix, given the fraction of the set that must overlap."""
        remaining = F.col("size") - F.col("rank")
        in_prefix = (
            remaining * min_overlap.denominator >= F.col("size") * min_overlap.numerator
        )
        return _add_column_suffix(
            ranked.filter(in_prefix).select("member", "owner", "size"), side, "member"
        )

    a_is_smaller = F.expr("size_a < size_b OR (size_a = size_b AND owner_a < owner_b)")
    size_filter = (
        F.col("size_a") * threshold.denominator >= F.col("size_b") * threshold.numerator
    )
    pair_cols = ["owner_a", "size_a", "owner_b", "size_b"]
    candidates = (
        tiled_join(
            select_prefix(2 * threshold / (1 + threshold), "a"),
            select_prefix(threshold, "b"),
            ["member"],
        )
        .filter(a_is_smaller & size_filter)
        .select(*pair_cols)
        .distinct()
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    verified = (
        candidates.join(_add_column_suffix(memberships, "a", "member"), "owner_a")
        .join(_add_column_suffix(memberships, "b", "member"), ["owner_b", "member"])
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("shared"))
        .filter(
            F.col("shared") * threshold.denominator >= union_size * threshold.numerator
        )
    )
    return _normalize_pair_order(verified, "shared", _jaccard().alias("jaccard"))


def _explode_owner_bitmap(side: str) -> Column:
    """Explode one side's bitmap word into a row per set bit, containing the owner's number."""
    set_bits = (
        f"filter(sequence(0, {_WORD_BITS - 1}), bit -> bit_get(bits_{side}, bit) = 1)"
    )
    owner_numbers = f"transform({set_bits}, bit -> word_{side} * {_WORD_BITS} + bit)"
    return F.explode(F.expr(owner_numbers)).alias(f"number_{side}")


def compute_set_overlaps(memberships: DataFrame) -> DataFrame:
    """Compute ``shared``, ``jaccard`` and ``size_product`` for owner pairs with a common member.

    Intended for few owners with many members each. Owners are numbered by descending set size, and
    each member's owners are packed into 64-bit bitmap words. Members with the same pair of words
    are aggregated before the bitmaps are exploded, and the expansion is split across two shuffles.
    ``memberships`` is read twice and should be materialized.
    """
    set_sizes = memberships.groupBy("owner").agg(F.count("*").alias("size"))
    with_sort_key = set_sizes.withColumn("smallness", -F.col("size"))
    owners = materialize(
        number_rows(with_sort_key, [], ["smallness", "owner"], "number")
    )
    bitmaps = materialize(
        memberships.join(owners, "owner")
        .groupBy("member", F.expr(f"number DIV {_WORD_BITS}").alias("word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, int(number % {_WORD_BITS})))").alias("bits"))
    )
    shared_sum = F.sum("shared").alias("shared")
    pairs = (
        tiled_join(
            _add_column_suffix(bitmaps, "a", "member"),
            _add_column_suffix(bitmaps, "b", "member"),
            ["member"],
        )
        .filter("word_a <= word_b")
        .groupBy("word_a", "bits_a", "word_b", "bits_b")
        .agg(F.count("*").alias("shared"))
        .select(_explode_owner_bitmap("a"), "word_b", "bits_b", "shared")
        .groupBy("number_a", "word_b", "bits_b")
        .agg(shared_sum)
        .select("number_a", _explode_owner_bitmap("b"), "shared")
        .filter("number_a < number_b")
        .groupBy("number_a", "number_b")
        .agg(shared_sum)
        .join(_add_column_suffix(owners, "a"), "number_a")
        .join(_add_column_suffix(owners, "b"), "number_b")
    )
    size_product = (F.col("size_a").cast("double") * F.col("size_b")).alias(
        "size_product"
    )
    return _normalize_pair_order(
        pairs, "shared", _jaccard().alias("jaccard"), size_product
    )
