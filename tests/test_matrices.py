"""Matrix-vector products are correct for any partitioning and shuffle blocks instead of edges."""

import numpy as np
import pytest

from linkweave.operators import matrices, ranking
from linkweave.operators.matrices import BACKWARD, FORWARD, LinkMatrix, Step
from tests import brute_force
from tests.support import (
    create_edge_df,
    stages_run,
    collect_sorted_rows,
    create_vertex_df,
)


def test_matrix_products_with_hub_and_empty_blocks(spark, monkeypatch):
    monkeypatch.setattr(matrices, "MAX_VALUES_PER_BLOCK", 2)
    vertices = [-(2**63), *range(6), 2**63 - 1]
    edges = [
        (-(2**63), 1),
        *((0, n) for n in range(1, 5)),
        (2, 1),
        (3, 0),
        (1, 2**63 - 1),
    ]
    steps = [
        Step(direction, lambda _, x: x, lambda _, sums, __: sums)
        for direction in (FORWARD, BACKWARD)
    ]
    with LinkMatrix(
        create_edge_df(spark, edges), create_vertex_df(spark, vertices)
    ) as matrix:
        result_df = matrix.unload(matrix.advance(matrix.weights(), steps)[0])
    dense = brute_force.adjacency_matrix(edges, vertices)
    assert collect_sorted_rows(result_df) == [
        (v, [x]) for v, x in zip(vertices, dense @ dense.sum(axis=0))
    ]


def test_pagerank_does_not_shuffle_per_vertex_rows_each_iteration(spark):
    vertices = list(range(1000))
    edges = [*brute_force.path(vertices), *((n, 0) for n in range(3, 1000, 7))]
    graph = create_edge_df(spark, edges), create_vertex_df(spark, vertices)
    with stages_run(spark) as stages:
        scores = [score for _, score in collect_sorted_rows(ranking.pagerank(*graph))]
    assert scores == pytest.approx(
        brute_force.pagerank(edges, vertices, vertices), rel=0.01
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 3 * len(edges)


def test_pagerank_on_empty_graph_returns_no_rows(spark):
    assert ranking.pagerank(
        create_edge_df(spark, []), create_vertex_df(spark, [])
    ).isEmpty()
