"""Iterative jobs return the same results after repeated loss of cached blocks and shuffle output."""

import pytest

from linkweave.cli import get_all_jobs
from linkweave.sources import scratch
from tests.support import assert_matches_sql, get_job_queries


@pytest.fixture
def losses(spark, monkeypatch):
    """Drop all cached blocks and shuffle output before each observed job to mimic executor loss."""
    spark_env = spark.sparkContext._jsc.sc().env()
    original_observed = scratch.observed
    loss_events = []

    def observe_after_executor_loss(df, **metrics):
        for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        loss_events.append(True)
        return original_observed(df, **metrics)

    monkeypatch.setattr(scratch, "observed", observe_after_executor_loss)
    return loss_events


@pytest.mark.parametrize(
    "name", ["connected_components", "convergence_trace", "click_paths"]
)
def test_job_recovers_from_repeated_executor_loss(spark, small_wiki, losses, name):
    assert_matches_sql(
        get_all_jobs()[name](spark, small_wiki), small_wiki, get_job_queries()[name]
    )
    assert len(losses) > 1
