import random
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from orbitloom.llm.grouping import LINK_SCHEMA, find_component_roots, union_find
from orbitloom.sources.scratch import Steps
from tests.llm.corpus import find_connected_components
from tests.support import assert_rows, create_df


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_union_find_labels_each_component_with_its_smallest_node(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(enumerate(union_find(30, left, right))) == find_connected_components(
        range(30), edges
    )


def test_long_chains_and_star_graphs_are_connected_across_partitions(shuffling):
    shuffled_nodes = random.Random(1).sample(range(1000, 1300), 300)
    edges = [
        *pairwise(range(300)),
        *pairwise(shuffled_nodes),
        *((-5, node) for node in range(2000, 2300)),
        (7, 7),
        (9, 8),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with Steps(shuffling) as steps:
        actual_df = find_component_roots(
            create_df(shuffling, edges, LINK_SCHEMA), steps
        )
        assert_rows(
            actual_df, [(node, root) for node, root in expected.items() if node != root]
        )
