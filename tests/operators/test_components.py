"""Tests for connected components against a pure-Python set-merging reference."""

import random
from collections import defaultdict

from starloom.operators.components import connected_components
from tests.support.frames import make_df


def collect_components(spark, edges):
    nodes_by_component = defaultdict(list)
    edges_df = make_df(spark, "x bigint, y bigint", edges)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    return sorted(map(sorted, nodes_by_component.values()))


def test_random_graph_with_hub_matches_reference(spark, as_if_large):
    rng = random.Random(1)
    edges = [tuple(rng.sample(range(-100, 200), 2)) for _ in range(110)]
    edges += [(2**60, spoke) for spoke in range(190, 260)]
    groups = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping)
        ]
    assert collect_components(spark, edges + edges[:9]) == sorted(map(sorted, groups))


def test_long_chain_forms_single_component(spark):
    edges = [(node, node + 1) for node in range(20_000)]
    assert collect_components(spark, edges) == [list(range(20_001))]


def test_ignores_self_loops_and_edges_with_null_endpoints(spark):
    assert collect_components(spark, [(1, 1), (2, None), (None, 3), (None, None)]) == []
