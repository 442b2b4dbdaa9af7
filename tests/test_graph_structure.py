"""Test k-cores, bridges, communities and distance estimates against exact reference results."""

from collections import Counter

import numpy as np
import pytest

from linkweave.operators import cohesion
from linkweave.operators.communities import detect_communities
from tests import brute_force
from tests.brute_force import to_undirected_pairs, clique_edges, path, cycle_edges
from tests.support import (
    create_edge_df,
    query_mutual_pairs,
    stages_run,
    collect_sorted_rows,
)

MIXED_GRAPH = to_undirected_pairs(
    [
        *clique_edges(range(6)),
        *path([5, 10, 11, 12]),
        *cycle_edges(range(12, 19)),
        *((0, leaf) for leaf in range(30, 50)),
        *path(range(100, 111)),
        *brute_force.random_edges(seed=4, n_vertices=40, n_edges=60),
    ]
)


def expected_cores(pairs):
    adjacency = brute_force.partners(pairs)
    cores = brute_force.core_numbers(pairs)
    return [(vertex, len(adjacency[vertex]), cores[vertex]) for vertex in sorted(cores)]


@pytest.fixture(scope="module")
def distance_counts(medium_wiki):
    """Return the number of other pages at each distance from every page in the medium wiki."""
    adjacency = brute_force.partners(query_mutual_pairs(medium_wiki))
    vertex_distances = (
        (vertex, brute_force.shortest_distances(adjacency, vertex))
        for vertex in adjacency
    )
    return {
        vertex: Counter(filter(None, distances.values()))
        for vertex, distances in vertex_distances
    }


def test_core_numbers_on_mixed_graph(spark, as_if_large):
    assert collect_sorted_rows(
        cohesion.compute_core_numbers(create_edge_df(spark, MIXED_GRAPH))
    ) == expected_cores(MIXED_GRAPH)


def test_converged_cores_are_not_shuffled_while_peeling_path(spark):
    pairs = to_undirected_pairs([*cycle_edges(range(2000)), *path(range(3000, 3024))])
    pairs_df = create_edge_df(spark, pairs)
    with stages_run(spark) as stages:
        cores = cohesion.compute_core_numbers(pairs_df)
    assert [row[2] for row in collect_sorted_rows(cores)] == [2] * 2000 + [1] * 24
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 10 * len(pairs)


def test_bridges_on_mixed_graph(spark, as_if_large):
    assert collect_sorted_rows(
        cohesion.find_bridges(create_edge_df(spark, MIXED_GRAPH))
    ) == brute_force.bridges(MIXED_GRAPH)


def test_community_detection_does_not_split_cliques(spark):
    pairs = [*clique_edges(range(12)), *clique_edges(range(20, 29)), (40, 41)]
    assert dict(
        collect_sorted_rows(detect_communities(create_edge_df(spark, pairs)))
    ) == brute_force.components(pairs)
