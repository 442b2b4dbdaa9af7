"""Mapping edges to their components never shuffles more than two id columns."""

import re

from linkweave.operators.components import between_components
from tests.support import (
    LARGE_INPUT_CONFIG,
    create_edge_df,
    settings,
    create_materialized_df,
    collect_sorted_rows,
)


def test_component_id_replaces_endpoint_before_next_shuffle(spark, capsys):
    edges = create_edge_df(spark, [(1, 2), (2, 3), (2, 3), (4, 2), (None, 1)])
    labels = create_materialized_df(
        spark, [(1, 1), (2, 1), (3, 3)], "vertex long, component_id long"
    )
    with settings(spark, {**LARGE_INPUT_CONFIG, "spark.sql.adaptive.enabled": "false"}):
        component_edges = between_components(edges, labels)
        component_edges.explain("formatted")
        assert collect_sorted_rows(component_edges) == [(1, 3), (1, 3), (4, 1)]
    assert set(
        re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out)
    ) == {"2"}
