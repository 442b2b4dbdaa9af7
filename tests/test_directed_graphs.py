"""Test ranking and reachability operators against exact reference results."""

from collections import Counter
from unittest import mock

import numpy as np
import pytest

from linkweave.operators import ranking, reachability
from linkweave.operators.components import between_components
from linkweave.operators.messaging import MessagePassingGraph
from linkweave.plans import articles
from tests import brute_force
from tests.brute_force import path, cycle_edges
from tests.support import (
    query_article_graph,
    create_edge_df,
    run_sql,
    collect_sorted_rows,
    create_vertex_df,
)

GRAPH_CASES = {
    "chained rings": [
        *(
            edge
            for start in range(0, 40, 4)
            for edge in cycle_edges(range(start, start + 4))
        ),
        *path(range(39, -1, -4)),
    ],
    "no cycle": [(3, 1), (3, 2), (1, 2), (2, 5), (4, 5), (8, 9)],
    "sparse random": brute_force.random_edges(seed=3, n_vertices=120, n_edges=190),
}
ISOLATED_VERTEX = 10**15


def collect_scores(df) -> np.ndarray:
    return np.array([row[1:] for row in collect_sorted_rows(df)]).squeeze()


@pytest.mark.parametrize("shape", GRAPH_CASES)
def test_strongly_connected_components_and_bow_tie_match_brute_force(spark, shape):
    edges = GRAPH_CASES[shape]
    vertices = {ISOLATED_VERTEX, *(endpoint for edge in edges for endpoint in edge)}
    graph = create_edge_df(spark, edges), create_vertex_df(spark, vertices)
    expected = brute_force.strong_components(edges, vertices)
    assert collect_sorted_rows(
        reachability.strongly_connected_components(*graph)
    ) == sorted(expected.items())
    regions = brute_force.bow_tie_regions(edges, vertices)
    assert collect_sorted_rows(reachability.classify_bow_tie_regions(*graph)) == sorted(
        regions.items()
    )


def test_long_cycle_converges_in_far_fewer_steps_than_edges(spark):
    graph = create_edge_df(spark, cycle_edges(range(2000))), create_vertex_df(
        spark, range(2000)
    )
    with mock.patch.object(
        MessagePassingGraph,
        "advance",
        autospec=True,
        side_effect=MessagePassingGraph.advance,
    ) as advance_spy:
        labels = reachability.strongly_connected_components(*graph)
    assert collect_sorted_rows(labels) == [(vertex, 0) for vertex in range(2000)]
    assert advance_spy.call_count < 25


def test_strongly_connected_components_on_sample_wiki(spark, small_wiki):
    labels = brute_force.strong_components(*query_article_graph(small_wiki))
    sizes = Counter(labels.values())
    expected = [(vertex, label, sizes[label]) for vertex, label in labels.items()]
    assert (
        collect_sorted_rows(articles.strong_components(spark, small_wiki)) == expected
    )


def test_link_traps_are_cyclic_components_without_outgoing_edges(spark, small_wiki):
    edges, vertices = query_article_graph(small_wiki)
    labels = brute_force.strong_components(edges, vertices)
    sizes = Counter(labels.values())
    adjacency = brute_force.build_adjacency(edges)
    expected = [
        (vertex, label, sizes[label])
        for vertex, label in labels.items()
        if 1 < sizes[label] == len(brute_force.shortest_distances(adjacency, vertex))
    ]
    assert collect_sorted_rows(articles.link_traps(spark, small_wiki)) == expected != []


def test_bow_tie_regions_on_sample_wiki(spark, small_wiki):
    expected = brute_force.bow_tie_regions(*query_article_graph(small_wiki))
    assert collect_sorted_rows(articles.bow_tie_regions(spark, small_wiki)) == sorted(
        expected.items()
    )


def test_shortest_paths_through_salted_hub(spark, as_if_large):
    edges = [(0, 1), *((1, n) for n in range(2, 100)), (50, 100), (40, 100), (101, 0)]
    paths = reachability.shortest_paths(
        create_edge_df(spark, edges),
        create_vertex_df(spark, range(102)),
        create_vertex_df(spark, [0]),
    )
    hub_neighbour_rows = [(n, 2, 1) for n in range(2, 100)]
    assert collect_sorted_rows(paths) == [
        (0, 0, None),
        (1, 1, 0),
        *hub_neighbour_rows,
        (100, 3, 40),
        (101, None, None),
    ]


def test_pagerank_on_sample_wiki_is_within_one_percent(spark, small_wiki):
    edges, vertices = query_article_graph(small_wiki)
    scores = collect_scores(articles.pagerank(spark, small_wiki))
    assert scores == pytest.approx(
        brute_force.pagerank(edges, vertices, vertices), rel=0.01
    )
    assert scores.sum() == pytest.approx(1)


def test_pagerank_does_not_stop_early_on_long_chain(spark):
    edges = [
        *((leaf, 0) for leaf in range(100, 900)),
        *path(range(60)),
        *cycle_edges([59, 60]),
    ]
    vertices = [*range(61), *range(100, 900)]
    scores = ranking.pagerank(
        create_edge_df(spark, edges), create_vertex_df(spark, vertices)
    )
    expected = brute_force.pagerank(edges, vertices, vertices)
    assert collect_scores(scores) == pytest.approx(expected, rel=0.01)


def test_topic_pagerank_on_sample_wiki(spark, small_wiki):
    edges, vertices = query_article_graph(small_wiki)
    sport_pages = run_sql(
        small_wiki, "SELECT page_id FROM page_topics WHERE topic = 'sport'"
    )
    sources = set(sport_pages["page_id"].to_pylist()) & set(vertices)
    scores = collect_scores(articles.topic_pagerank(spark, small_wiki))
    assert np.abs(scores - brute_force.pagerank(edges, vertices, sources)).sum() <= 0.01
    adjacency = brute_force.build_adjacency(edges)
    reachable = {
        v
        for source in sources
        for v in brute_force.shortest_distances(adjacency, source)
    }
    assert (scores > 0).tolist() == [vertex in reachable for vertex in vertices]


def test_unknown_topic_returns_no_rows(spark, small_wiki):
    assert articles.topic_pagerank(spark, small_wiki, topic="Sport").isEmpty()


def test_hubs_and_authorities_on_sample_wiki(spark, small_wiki, as_if_large):
    matrix = brute_force.adjacency_matrix(*query_article_graph(small_wiki))
    hub = np.ones(len(matrix))
    for _ in range(10):
        authority = matrix.T @ hub
        hub = matrix @ authority
        hub = hub / hub.sum()
        authority = authority / authority.sum()
    scores = collect_scores(articles.hubs_and_authorities(spark, small_wiki))
    assert scores == pytest.approx(np.column_stack([hub, authority]), rel=1e-9, abs=0)


def test_scores_and_regions_on_graph_without_edges(spark):
    graph = create_edge_df(spark, []), create_vertex_df(spark, [1, 2])
    assert collect_sorted_rows(ranking.pagerank(*graph)) == [(1, 0.5), (2, 0.5)]
    assert collect_sorted_rows(ranking.hubs_and_authorities(*graph, 3)) == [
        (1, 0.0, 0.0),
        (2, 0.0, 0.0),
    ]
    assert collect_sorted_rows(reachability.classify_bow_tie_regions(*graph)) == [
        (1, "core"),
        (2, "disconnected"),
    ]


def test_bow_tie_maps_full_edge_table_to_components_once(spark):
    edges = create_edge_df(spark, [(1, 2), (2, 1), (2, 1), (2, 3), (2, 3)])
    patcher = mock.patch.object(
        reachability, "between_components", wraps=between_components
    )
    with patcher as spy:
        regions = reachability.classify_bow_tie_regions(
            edges, create_vertex_df(spark, [1, 2, 3])
        )
    assert collect_sorted_rows(regions) == [(1, "core"), (2, "core"), (3, "out")]
    assert sum(call.args[0] is edges for call in spy.call_args_list) == 1
