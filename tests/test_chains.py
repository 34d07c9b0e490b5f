"""Test the chain operators against a brute-force traversal of each row's parent links."""

import random
from collections import Counter

import pytest

from coldshelf.operators import chains
from coldshelf.session import create_literal_df
from tests.support import row_multiset


def _make_edge_case_graph():
    """Build a graph with a long chain, cycles of several lengths with tails, a hub, and null/unknown/self parents."""
    rng = random.Random(11)
    node_ids = rng.sample(range(-500, 500), 400)
    parents = {
        node: rng.choice((None, node, 9999, node_ids[0], rng.choice(node_ids)))
        for node in node_ids
    }
    parents |= dict(zip(node_ids[1:70], node_ids))
    for start, length in ((100, 2), (110, 3), (130, 16), (160, 17)):
        cycle = node_ids[start : start + length]
        parents |= dict(zip(cycle, cycle[1:] + cycle[:1]))
        tail = node_ids[start + length - 1 : start + length + 6]
        parents |= dict(zip(tail[1:], tail))
    marked = {
        node_ids[0],
        node_ids[69],
        node_ids[135],
        *node_ids[100:108],
        *rng.sample(node_ids[200:], 40),
    }
    return parents, marked


def _make_cycle_with_min_id_on_tail():
    return {1: 2, 2: 3, 3: 4, 4: 5, 5: 9, 9: 8, 8: 7, 7: 6, 6: 9}, {1}


@pytest.fixture(
    scope="module", params=[_make_edge_case_graph, _make_cycle_with_min_id_on_tail]
)
def graph(request, spark):
    parents, marked = request.param()
    paths = {}
    for node in parents:
        path = paths[node] = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
    rows = [(node, parent, node in marked or None) for node, parent in parents.items()]
    return (
        create_literal_df(spark, rows, "id bigint, parent bigint, marked boolean"),
        paths,
        marked,
    )


def test_find_descendants(graph):
    nodes_df, paths, marked = graph
    expected = [
        next(
            (node, depth, ancestor)
            for depth, ancestor in enumerate(path)
            if ancestor in marked
        )
        for node, path in paths.items()
        if marked & set(path)
    ]
    assert row_multiset(chains.find_descendants(nodes_df)) == Counter(expected)


def test_find_ancestors(graph):
    nodes_df, paths, marked = graph
    min_hops = {}
    for node in marked:
        for hops, ancestor in enumerate(paths[node]):
            min_hops[ancestor] = min(hops, min_hops.get(ancestor, hops))
    assert row_multiset(chains.find_ancestors(nodes_df)) == Counter(min_hops.items())


def test_with_chain_stats(graph):
    nodes_df, paths, marked = graph
    expected = []
    for node, path in paths.items():
        chain = {other for other in paths if path[-1] in paths[other]}
        expected.append((node, min(chain), len(chain), chain <= marked))
    actual_df = chains.with_chain_stats(nodes_df).select(
        "id", "chain_id", "chain_rows", "all_marked"
    )
    assert row_multiset(actual_df) == Counter(expected)
