"""Tests for graph algorithms on long chains, hubs and cycles."""

import pytest

from chainlake.graph import algorithms, payments
from tests.builders import make_event, create_df, make_text_payload
from tests.support import rows

EDGE_SCHEMA = "src string, dst string"


def test_connected_components_with_long_chain_hub_and_self_loop(spark):
    chain_edges = [(f"c{n}", f"c{n + 1}") for n in range(120)]
    hub_edges = [("hub", f"h{n}") for n in range(50)] * 2
    labels_df = algorithms.connected_components(
        create_df(spark, [*chain_edges, *hub_edges, ("x", "x")], EDGE_SCHEMA)
    )
    actual = rows(labels_df)
    assert len(actual) == 121 + 51
    assert len({label for _, label in actual}) == 2
    assert all(vertex[0] == label[0] for vertex, label in actual)


def test_finds_roots_at_any_depth_and_excludes_vertices_leading_to_cycles(spark):
    chain_edges = [(f"n{n + 1}", f"n{n}") for n in range(37)]
    cycle_edges = [("self", "self"), ("a", "b"), ("b", "c"), ("c", "a"), ("tail", "a")]
    roots_df = algorithms.find_tree_roots(
        create_df(spark, chain_edges + cycle_edges, "vertex string, parent string")
    )
    assert rows(roots_df) == sorted((f"n{n}", "n0", n) for n in range(1, 38))


def test_hub_sharding_does_not_change_page_rank(spark, monkeypatch):
    monkeypatch.setattr(algorithms, "EDGES_PER_SHARD", 3)
    edges = [("hub", f"v{n}") for n in range(10)] + [
        ("v1", "hub"),
        ("v2", "v1"),
        ("lone", "v2"),
    ]
    scores = dict.fromkeys({vertex for edge in edges for vertex in edge}, 1 / 12)
    targets = {
        v: [dst for src, dst in edges if src == v] or list(scores) for v in scores
    }
    for _ in range(3):
        contributions = [
            (dst, scores[v] / len(targets[v])) for v in scores for dst in targets[v]
        ]
        scores = {
            v: 0.15 / 12 + 0.85 * sum(c for dst, c in contributions if dst == v)
            for v in scores
        }
    ranks_df = algorithms.page_rank(create_df(spark, edges, EDGE_SCHEMA), iterations=3)
    assert dict(rows(ranks_df, "vertex", "score")) == pytest.approx(scores)


def test_longer_path_with_earlier_arrival_reaches_more_vertices(spark):
    edges = [("s", "a", 9), ("s", "b", 1), ("b", "a", 1), ("a", "c", 5), ("c", "d", 5)]
    edges += [("a", "too early", 0), ("a", "s", 9)]
    arrivals_df = algorithms.find_earliest_arrivals(
        create_df(spark, edges, f"{EDGE_SCHEMA}, time int"), "s", max_hops=3
    )
    assert rows(arrivals_df) == [("a", 1, 1), ("b", 1, 1), ("c", 3, 5)]


def test_similar_payers_ignores_public_services_and_small_payee_sets(spark):
    payees_by_payer = {"a": "pqrsX", "b": "pqrtX", "c": "pqrX", "d": "uvwyX", "e": "X"}
    events = [
        make_event(
            f"Coin.{name}",
            make_text_payload(amount="1", **{field: account}),
            tx_id=payer + payee,
        )
        for payer, payees in payees_by_payer.items()
        for payee in payees * 2
        for name, field, account in [
            ("Debited", "from", payer),
            ("Credited", "to", payee),
        ]
    ]
    similar_df = payments.similar_payers(
        create_df(spark, events, "raw_events"), service_payers=4
    )
    assert rows(similar_df) == [("a", "b", 3, 0.6)]


def test_self_payment_does_not_count_toward_service_threshold(spark):
    def make_transfer_events(tx_id, payers, payees):
        sides = [("Debited", "from", payers), ("Credited", "to", payees)]
        return [
            make_event(
                f"Coin.{name}",
                make_text_payload(amount="1", **{field: account}),
                tx_id=tx_id,
            )
            for name, field, accounts in sides
            for account in accounts
        ]

    events_df = create_df(
        spark,
        make_transfer_events("small", "abp", "p")
        + make_transfer_events("large", "abcd", "q"),
        "raw_events",
    )
    similar_df = payments.similar_payers(events_df, min_payees=1, service_payers=2)
    assert rows(similar_df) == [("a", "b", 1, 1.0)]
