"""Test that connected components do not depend on the number of edge partitions."""

from collections import defaultdict

import pytest

from logweir.llm.components import components_of
from tests.builders import make_df


@pytest.mark.parametrize("part_edges", [2**19, 25])
def test_finds_components_of_chain_star_and_cycle_graphs(spark, part_edges):
    chain = [(node, node + 1) for node in range(-60, 60)]
    star = [(leaf, 300) for leaf in range(301, 400)]
    cycles = [(500, 501), (501, 502), (502, 500), (502, 500), (600, 600)]
    edges_df = make_df(spark, "src long, dst long", chain + star + cycles)
    members = defaultdict(list)
    for node, component in sorted(components_of(edges_df, part_edges).collect()):
        members[component].append(node)
    assert list(members.values()) == [
        [*range(-60, 61)],
        [*range(300, 400)],
        [500, 501, 502],
    ]
