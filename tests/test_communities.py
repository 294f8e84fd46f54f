"""Communities of the co-purchase graph, on small graphs whose best split is known."""

from __future__ import annotations

from itertools import combinations

from basketry.operators import graph


def _clique(nodes, orders):
    return [(a, b, orders) for a, b in combinations(nodes, 2)]


def _split(spark, pairs):
    df = spark.createDataFrame(pairs, "product_a long, product_b long, orders long")
    rows = graph.communities(graph.undirected_edges(df)).collect()
    assert len({r.product_id for r in rows}) == len(rows)
    found = {}
    for r in rows:
        found.setdefault((r.community_id, r.community_size), set()).add(r.product_id)
    assert all(i == min(own) and n == len(own) for (i, n), own in found.items())
    return sorted(map(sorted, found.values()))


def test_cliques_in_a_ring_are_told_apart_and_row_order_changes_nothing(spark):
    groups = [list(range(10 * i, 10 * i + 6)) for i in range(1, 6)]
    pairs = [p for g in groups for p in _clique(g, 30)]
    pairs += [(10, 55, 10)] + [(a[-1], b[0], 10) for a, b in zip(groups, groups[1:], strict=False)]
    apart = [[100, 101, 102, 103], [200, 201]]  # no links to the ring
    pairs += [p for g in apart for p in _clique(g, 12)]
    assert _split(spark, pairs) == groups + apart
    assert _split(spark, pairs[::-1]) == groups + apart


def test_a_graph_without_structure_stays_whole(spark):
    assert _split(spark, _clique(range(4), 10)) == [[0, 1, 2, 3]]


def test_no_pairs_give_no_communities(spark):
    assert _split(spark, []) == []
