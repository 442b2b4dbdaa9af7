"""Neighbours that two vertices cannot share are pruned before the join."""

from linkweave.operators import neighbourhoods
from tests.support import (
    LARGE_INPUT_CONFIG,
    create_edge_df,
    settings,
    stages_run,
    collect_sorted_rows,
)


def test_unshared_neighbours_are_not_shuffled(spark):
    unshared_edges = [
        (page, 1000 + 5 * page + offset) for page in range(60) for offset in range(5)
    ]
    candidate_pairs = [(low, high) for high in range(60) for low in range(high)]
    input_dfs = create_edge_df(spark, candidate_pairs), create_edge_df(
        spark, [*unshared_edges, (3, 999), (7, 999)]
    )
    no_broadcast_config = LARGE_INPUT_CONFIG | {
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"
    }
    with settings(spark, no_broadcast_config), stages_run(spark) as stages:
        assert collect_sorted_rows(
            neighbourhoods.count_shared_mutual_neighbours(*input_dfs)
        ) == [(3, 7, 1)]
    assert max(stage.shuffleWriteRecords() for stage in stages) <= len(candidate_pairs)
