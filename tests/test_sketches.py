"""Sketch-based estimates over the link table stay within their error bounds."""

import math

import numpy as np

from linkweave.operators import sketches
from linkweave.plans import raw_links
from linkweave.plans.raw_links_sql import (
    EXACT_INLINK_COUNTS,
    OUTLINK_COUNTS_BY_NAMESPACE,
)
from tests.support import run_sql, stages_run, collect_sorted_rows


def test_inlink_estimates_are_within_error_bound(spark, medium_wiki):
    exact = np.array(collect_sorted_rows(run_sql(medium_wiki, EXACT_INLINK_COUNTS)))
    estimated = np.array(
        collect_sorted_rows(raw_links.approx_inlink_counts(spark, medium_wiki))
    )
    assert np.array_equal(estimated[:, 0], exact[:, 0])
    assert np.all(
        np.abs(estimated[:, 1] - exact[:, 1]) <= np.maximum(0.05 * exact[:, 1], 1)
    )


def test_outlink_quantiles_are_within_rank_error_bound(spark, medium_wiki):
    counts = collect_sorted_rows(run_sql(medium_wiki, OUTLINK_COUNTS_BY_NAMESPACE))
    exact = {namespace: np.array(values) for namespace, values in counts}
    rows = collect_sorted_rows(raw_links.approx_outlink_quantiles(spark, medium_wiki))
    assert [row[:2] for row in rows] == [
        (n, q) for n in exact for q in raw_links.QUANTILES
    ]
    for namespace, quantile, n_pages, n_links in rows:
        values = exact[namespace]
        assert n_pages == len(values)
        assert n_links in values
        assert (values < n_links).sum() <= math.ceil((quantile + 0.0005) * n_pages)
        assert (values <= n_links).sum() >= math.floor((quantile - 0.0005) * n_pages)


def test_task_memory_is_bounded_for_large_input_partition(spark):
    columns = "0 AS pl_from_namespace", "id div 1000 AS pl_from", "id AS pl_target_id"
    links = spark.range(0, 2_000_000, 1, 1).selectExpr(*columns)
    with stages_run(spark) as stages:
        assert collect_sorted_rows(
            sketches.estimate_out_degree_quantiles(links, [0.5])
        ) == [(0, 0.5, 2000, 1000)]
    assert (
        max(stage.peakExecutionMemory() / stage.numTasks() for stage in stages)
        < 150 << 20
    )
