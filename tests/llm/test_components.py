"""Tests for connected components computed by union-find over chunks of edges."""

import random

import pytest

from scrubline.llm.components import connected_components
from scrubline.llm.runtime import scratch_tables
from scrubline.sources.literals import create_literal_df
from tests.llm import brute_force


@pytest.mark.parametrize("links_per_chunk", [150, 10_000])
def test_labels_star_chain_and_random_components_with_min_node_id(
    spark, links_per_chunk
):
    rng = random.Random(1)
    edges = [(500, node) for node in range(400, 600)] + [
        (n, n + 1) for n in range(-200, 0)
    ]
    edges += [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(200)
    ]
    edges += [(2**63 - 1, -(2**63))] * 3
    with scratch_tables(spark) as store:
        edges_df = create_literal_df(spark, edges, "one bigint, other bigint")
        actual = dict(connected_components(edges_df, store, links_per_chunk).collect())
    assert actual == brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
