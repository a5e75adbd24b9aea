"""Tests comparing set overlap operators with a brute-force pairwise reference."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from chainlake.operators.overlap import compute_set_overlaps, find_similar_sets
from tests.builders import create_df
from tests.support import rows

_rng = Random(7)
# More owners than fit in two 64-bit words, with one hot member shared by nearly all of them.
SETS = {
    f"o{n:03}": set(
        _rng.choices(range(25), [30] + [3] * 6 + [1] * 18, k=_rng.randint(1, 12))
    )
    for n in range(140)
}


def memberships(spark):
    pairs = [(owner, member) for owner, members in SETS.items() for member in members]
    return create_df(spark, pairs, "owner string, member int")


def brute_force_similar_pairs(threshold):
    pairs = combinations(SETS, 2)
    sizes = ((a, b, len(SETS[a] & SETS[b]), len(SETS[a] | SETS[b])) for a, b in pairs)
    return [
        (a, b, shared, shared / union)
        for a, b, shared, union in sizes
        if shared and shared >= threshold * union
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(3, 5), Fraction(1)], ids=str
)
def test_similar_sets_match_brute_force(spark, many_tasks, threshold):
    assert (
        rows(find_similar_sets(memberships(spark), threshold))
        == brute_force_similar_pairs(threshold)
        != []
    )


def test_set_overlaps_match_brute_force(spark):
    overlaps = compute_set_overlaps(memberships(spark))
    assert rows(
        overlaps, "owner_a", "owner_b", "shared", "jaccard"
    ) == brute_force_similar_pairs(0)
