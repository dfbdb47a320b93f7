"""Test connected components against a pure-Python reference on edge-case graph topologies."""

import random
from itertools import pairwise

from tests.rows import collect_tuples
from tripmesh.operators.graph import connected_components
from tripmesh.sources.literals import create_local_df
from tripmesh.sources.scratch import materialise

LINKS_SCHEMA = {"node": "bigint", "parent": "bigint"}


def test_converges_in_few_iterations_on_chain_star_and_random_graphs(spark):
    rng, materialised_dfs = random.Random(1), []
    edges = [
        *pairwise(rng.sample(range(1000), 1000)),
        *((leaf, 2000) for leaf in range(1000, 2000)),
    ]
    edges += [tuple(rng.sample(range(3000, 3500), 2)) for _ in range(260)] * 2
    components = {}
    for edge in edges:
        merged = set().union(*(components.get(node, {node}) for node in edge))
        components |= dict.fromkeys(merged, merged)

    def record_and_materialise(df):
        materialised_dfs.append(df)
        return materialise(df)

    actual_df = connected_components(
        create_local_df(spark, LINKS_SCHEMA, edges), record_and_materialise
    )
    assert collect_tuples(actual_df) == sorted(
        (node, min(component)) for node, component in components.items()
    )
    assert len(materialised_dfs) < 50


def test_empty_graph_has_no_components(spark):
    assert (
        collect_tuples(connected_components(create_local_df(spark, LINKS_SCHEMA))) == []
    )
