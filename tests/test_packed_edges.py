"""Edges are shuffled to matrix tiles in packed form, and iterations retain minimal prior state."""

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


def test_storage_and_shuffle_use_few_bytes_per_edge(spark):
    endpoints = np.random.default_rng(0).integers(0, 2000, (60_000, 2))
    graph = create_edge_df(spark, endpoints.tolist()), create_vertex_df(
        spark, range(2000)
    )
    with stages_run(spark) as stages:
        result_df = ranking.hubs_and_authorities(*graph, 1)
    assert [row[2] for row in collect_sorted_rows(result_df)] == pytest.approx(
        np.bincount(endpoints[:, 1]) / len(endpoints)
    )
    bytes_written = sum(
        stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages
    )
    assert bytes_written < 14 * len(endpoints)


def test_short_runs_preserve_duplicate_edges_and_extreme_id_gaps(spark, monkeypatch):
    monkeypatch.setattr(matrices, "MAX_VALUES_PER_BLOCK", 50)
    monkeypatch.setattr(matrices, "EDGES_PER_SORT", 20)
    monkeypatch.setattr(matrices, "MAX_EDGES_PER_RUN", 7)
    vertices = [-(2**63), *range(10), 2**63 - 1]
    endpoint_indices = np.random.default_rng(1).integers(0, len(vertices), (200, 2))
    edges = [(vertices[src], vertices[dst]) for src, dst in endpoint_indices]
    steps = [
        Step(direction, lambda _, x: x, lambda _, sums, __: sums)
        for direction in (FORWARD, BACKWARD)
    ]
    with LinkMatrix(
        create_edge_df(spark, edges), create_vertex_df(spark, vertices)
    ) as matrix:
        result_df = matrix.unload(matrix.advance(matrix.weights(), steps)[0])
    dense = np.zeros((len(vertices), len(vertices)))
    np.add.at(dense, tuple(endpoint_indices.T), 1)
    assert collect_sorted_rows(result_df) == [
        (v, [x]) for v, x in zip(vertices, dense @ dense.sum(axis=0))
    ]


def test_step_retains_only_summary_of_previous_state(spark):
    def sum_state(state):
        return state.sum(keepdims=True)

    step = Step(
        FORWARD,
        lambda _, x: x,
        lambda _, sums, previous_total: sums + previous_total,
        True,
        sum_state,
    )
    with LinkMatrix(
        create_edge_df(spark, [(0, 1), (2, 1)]), create_vertex_df(spark, range(3))
    ) as matrix:
        result_df = matrix.unload(matrix.advance(matrix.weights(), [step])[0])
    assert collect_sorted_rows(result_df) == [(0, [3.0]), (1, [5.0]), (2, [3.0])]


def test_personalised_pagerank_converges_with_unreachable_blocks(spark, monkeypatch):
    monkeypatch.setattr(matrices, "MAX_VALUES_PER_BLOCK", 8)
    vertices = list(range(30))
    edges = [(0, 1), (1, 2), (2, 0), (7, 0), (8, 9)]
    input_dfs = (
        create_edge_df(spark, edges),
        create_vertex_df(spark, vertices),
        create_vertex_df(spark, [0]),
    )
    scores = np.array(
        [
            score
            for _, score in collect_sorted_rows(
                ranking.personalised_pagerank(*input_dfs)
            )
        ]
    )
    assert np.abs(scores - brute_force.pagerank(edges, vertices, [0])).sum() <= 0.01
    assert not scores[3:].any()
