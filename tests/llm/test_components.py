import random

import pytest

from habitmap.llm.components import EDGE_SCHEMA, connected_components
from habitmap.storage import materialize
from tests.llm.support import frame, find_connected_components


@pytest.mark.usefixtures("as_if_large")
def test_chains_stars_and_loops_across_partitions_converge_in_few_iterations(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1300)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ] * 2
    materialized_dfs = []

    def materialize_spy(forest_df):
        materialized_dfs.append(materialize(forest_df))
        return materialized_dfs[-1]

    roots = connected_components(
        frame(spark, edges, EDGE_SCHEMA).select("node", "root"), materialize_spy
    )
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert sorted(roots.collect()) == sorted(expected) and len(materialized_dfs) <= 12
