"""HITS (hubs and authorities) shuffles few rows regardless of the iteration count."""

import pytest

from linkweave.operators import ranking
from tests.support import (
    create_edge_df,
    stages_run,
    collect_sorted_rows,
    create_vertex_df,
)


def test_hits_on_star_graph_with_odd_iteration_count(spark):
    graph = create_edge_df(spark, [(0, n) for n in range(1, 501)]), create_vertex_df(
        spark, range(501)
    )
    with stages_run(spark) as stages:
        actual = collect_sorted_rows(ranking.hubs_and_authorities(*graph, 3))
    assert actual == [
        (0, 1.0, 0.0),
        *((n, 0.0, pytest.approx(1 / 500)) for n in range(1, 501)),
    ]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1500
