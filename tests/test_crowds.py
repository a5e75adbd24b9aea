"""Graph algorithms must return the same results for bicliques as for their expanded edges."""

from random import Random

import pytest

from chainlake.graph import algorithms, crowds
from tests.builders import create_df
from tests.support import rows


@pytest.fixture(scope="module")
def graphs(spark):
    """Build overlapping groups of varying size, as a full edge list and as edges plus bicliques."""
    rng = Random(2)
    accounts = [f"a{number:02d}" for number in range(60)]
    senders, receivers = [], []
    for group in range(24):
        candidates = accounts[2 * group : 2 * group + 12]
        senders += [
            (group, src) for src in rng.sample(candidates, rng.choice([1, 2, 3, 6]))
        ]
        payees = rng.choices(candidates, k=rng.choice([0, 1, 3, 3, 5]))
        receivers += [(group, dst, group + rng.randrange(6)) for dst in payees]
    senders += [(-1, name) for name in ("no", "one", "receives")]
    senders = create_df(spark, senders, "tx int, src string")
    receivers = create_df(spark, receivers, "tx int, dst string, time bigint")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(crowds, "MAX_PAIRED_SIDE", 2)
        factored_graph = crowds.build_edges_and_bicliques(senders, receivers, ["tx"])
    assert factored_graph[1].senders.select("crowd").distinct().count() > 5
    return senders.join(receivers, "tx").filter("src != dst").drop("tx"), factored_graph


def test_page_rank_and_degrees_match_expanded_graph(graphs):
    expanded_df, factored_graph = graphs
    expected = rows(algorithms.page_rank(expanded_df, iterations=2))
    actual = rows(algorithms.page_rank(*factored_graph, iterations=2))
    assert actual == [(*fields, pytest.approx(score)) for *fields, score in expected]


def test_label_propagation_matches_expanded_graph(graphs):
    expanded_df, factored_graph = graphs
    expected = rows(algorithms.propagate_labels(expanded_df, iterations=2))
    assert rows(algorithms.propagate_labels(*factored_graph, iterations=2)) == expected


def test_earliest_arrivals_match_expanded_graph(graphs):
    expanded_df, (edges_df, bicliques) = graphs
    source = expanded_df.groupBy("src").count().orderBy("count", "src").tail(1)[0].src
    expected = rows(algorithms.find_earliest_arrivals(expanded_df, source, 3))
    assert len(expected) > 5
    assert (
        rows(algorithms.find_earliest_arrivals(edges_df, source, 3, bicliques))
        == expected
    )


def test_computes_large_biclique_degrees_without_materializing_edges(spark):
    senders_df = spark.range(0, 60_000).selectExpr(
        "id DIV 60000 AS tx", "string(id) AS src"
    )
    receivers_df = spark.range(20_000, 100_000).selectExpr(
        "id DIV 100000 AS tx", "string(id) AS dst"
    )
    edges_df, blocks = algorithms.deduplicate_edges(
        *crowds.build_edges_and_bicliques(senders_df, receivers_df, ["tx"])
    )
    assert (edges_df.count(), blocks.links.count()) == (0, 1)
    assert rows(
        algorithms.compute_degrees(edges_df, blocks)
        .groupBy("in_degree", "out_degree")
        .count()
    ) == [
        (0, 80_000, 20_000),
        (59_999, 79_999, 40_000),
        (60_000, 0, 40_000),
    ]
