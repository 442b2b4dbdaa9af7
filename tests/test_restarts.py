"""Test personalised PageRank with a small set of restart vertices."""

import numpy as np

from linkweave.operators import ranking
from tests import brute_force
from tests.support import (
    create_edge_df,
    stages_run,
    collect_sorted_rows,
    create_vertex_df,
)


def test_meets_tight_tolerance_with_few_shuffled_rows(spark):
    vertices = list(range(600))
    edges = [*((0, n) for n in range(1, 599)), (1, 0), (599, 0)]
    input_dfs = (
        create_edge_df(spark, edges),
        create_vertex_df(spark, vertices),
        create_vertex_df(spark, [1, 999]),
    )
    with stages_run(spark) as stages:
        rows = collect_sorted_rows(
            ranking.personalised_pagerank(*input_dfs, tolerance=1e-12)
        )
    scores = np.array([score for _, score in rows])
    assert np.abs(scores - brute_force.pagerank(edges, vertices, [1])).sum() <= 1e-12
    assert scores[599] == 0
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 4 * len(edges)
