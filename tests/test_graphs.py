"""Compare graph algorithms with brute-force results on chains, stars, cycles and random graphs."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from logweir.operators import graphs
from logweir.plans.analysis import service_criticality
from tests.builders import make_df
from tests.compare import collect_sorted_tuples

_random = Random(5)
CHAIN = [(node, node + 1) for node in range(100, 140)]
STAR = [(leaf, 300) for leaf in range(301, 340)]
CYCLE = [(400, 401), (401, 402), (402, 400), (403, 400)]
RANDOM_EDGES = [(_random.randrange(40), _random.randrange(40)) for _ in range(45)]
EDGES = CHAIN + STAR + CYCLE + CYCLE + RANDOM_EDGES


def make_edges_df(spark, edges):
    return make_df(spark, "src bigint, dst bigint", edges)


def reference_distances(edges) -> dict[tuple, int]:
    adjacency, distances = defaultdict(set), {}
    for src, dst in edges:
        adjacency[src].add(dst)
    for start in list(adjacency):
        visited, frontier, hops = {start}, {start}, 0
        while (
            frontier := set().union(*(adjacency[node] for node in frontier)) - visited
        ):
            visited, hops = visited | frontier, hops + 1
            distances |= {(start, node): hops for node in frontier}
    return distances


def reference_page_rank(edges) -> list[tuple]:
    nodes = sorted({node for edge in edges for node in edge})
    node_index = {node: i for i, node in enumerate(nodes)}
    num_nodes = len(nodes)
    adjacency = np.zeros((num_nodes, num_nodes))
    for src, dst in edges:
        adjacency[node_index[dst], node_index[src]] = 1
    out_degree = adjacency.sum(axis=0)
    transition_matrix = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / num_nodes
    )
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    approx_scores = (pytest.approx(score, abs=1e-10) for score in scores)
    return list(zip(nodes, adjacency.sum(axis=1), out_degree, approx_scores))


def test_connected_components_match_reference(spark):
    reachable = defaultdict(set)
    for start, node in reference_distances(EDGES + [edge[::-1] for edge in EDGES]):
        reachable[start] |= {start, node}
    labels = collect_sorted_tuples(
        graphs.connected_components(make_edges_df(spark, EDGES))
    )
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert len(labels) == len(reachable)
    assert set(map(frozenset, nodes_by_component.values())) == set(
        map(frozenset, reachable.values())
    )


def test_shortest_hops_match_reference(spark):
    expected = sorted(
        (*pair, hops) for pair, hops in reference_distances(EDGES).items()
    )
    assert (
        collect_sorted_tuples(graphs.shortest_hops(make_edges_df(spark, EDGES)))
        == expected
    )


def test_page_rank_converges_to_fixed_point(spark):
    assert collect_sorted_tuples(
        graphs.page_rank(make_edges_df(spark, EDGES))
    ) == reference_page_rank(EDGES)


def test_service_criticality_matches_call_graph_page_rank(spark, tables):
    edges = [
        tuple(row.values()) for row in tables.rows("SELECT caller, callee FROM calls")
    ]
    assert collect_sorted_tuples(
        service_criticality(spark, tables.folder)
    ) == reference_page_rank(edges)


def test_resolves_roots_at_any_depth(spark):
    rng = Random(9)
    trees = {
        "deep": {node: node - 1 if node else None for node in range(150)},
        "broken": {node: node - 1 for node in range(70)},
        "ring with a tail": {node: node - 1 if node else 36 for node in range(90)},
        "self": {0: 0},
        "random": {node: rng.choice([None, *range(105)]) for node in range(100)},
    }

    def find_root(parents, node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return "orphaned", None, None
            if parents[node] is None:
                return "rooted", node, depth
            node = parents[node]
        return "cyclic", None, None

    rows = sorted(
        (tree, *edge) for tree, parents in trees.items() for edge in parents.items()
    )
    resolved_df = graphs.resolve_roots(
        make_df(spark, "tree string, node int, parent int", rows)
    )
    assert collect_sorted_tuples(resolved_df) == [
        (*row, *find_root(trees[row[0]], row[1])) for row in rows
    ]
