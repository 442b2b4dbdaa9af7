"""Tests that link suggestions aggregate links once and prune non-candidate common neighbours."""

from linkweave.operators import neighbourhoods
from linkweave.sources.schemas import INPUTS
from tests.support import create_edge_df, stages_run, collect_sorted_rows


def named_rows(dataset, prefix, ids):
    rows = (
        {f"{prefix}_id": n, f"{prefix}_title": f"P{n}", f"{prefix}_namespace": 0}
        for n in ids
    )
    return [tuple(map(row.get, INPUTS[dataset].names)) for row in rows]


def test_pruned_neighbours_are_not_rescanned(spark):
    ring_edges = [(page_id, 100 + (page_id + 1) % 1000) for page_id in range(100, 1100)]
    pairs_df = create_edge_df(
        spark, ring_edges + [(a, b) for a in (1, 2) for b in (3, 4, 5)]
    )
    existing_df = create_edge_df(spark, [(1, 2)])
    with stages_run(spark) as stages:
        assert collect_sorted_rows(
            neighbourhoods.suggest_links(pairs_df, existing_df, 3, 5)
        ) == [(2, 1, 1, 3)]
    assert sum(stage.outputRecords() >= 2 * len(ring_edges) for stage in stages) == 1
    assert sum(stage.inputRecords() >= 2 * len(ring_edges) for stage in stages) == 1
