"""Test connected components via graph contraction and label propagation, including snapshots."""

import logging
import random
from functools import partial
from unittest import mock

import pytest

from linkweave.operators import component_reports, graphs
from linkweave.operators.components import connected_components
from linkweave.operators.propagation import (
    IterationLimitError,
    initialize_labels,
    propagate_once,
    propagate_until_stable,
)
from linkweave.plans import component_reports as report_jobs
from linkweave.plans import components as jobs
from linkweave.plans import components_sql
from linkweave.sources.snapshots import SnapshotMismatchError, SnapshotStore
from linkweave.sources.workspace import Workspace
from tests import brute_force
from tests.brute_force import clique_edges, path
from tests.support import (
    LARGE_INPUT_CONFIG,
    assert_matches_sql,
    create_edge_df,
    query_mutual_pairs,
    settings,
    create_materialized_df,
    collect_sorted_rows,
    written_plans,
)

GRAPH_CASES = {
    "sorted path": path(range(3000)),
    "shuffled path": path(random.Random(1).sample(range(400), 400)),
    "star around the largest id": [(1000, leaf) for leaf in range(300)],
    "bridged cliques": [
        *clique_edges(range(10)),
        *clique_edges(range(20, 30)),
        (9, 29),
        *clique_edges([40, 41, 42]),
    ],
    "sparse random": brute_force.random_edges(seed=2, n_vertices=500, n_edges=400),
}
LABEL_SCHEMA = "vertex long, component_id long"


def create_snapshot_store(spark, edges_df, workspace_dir, interval=3):
    return SnapshotStore(
        Workspace(spark, workspace_dir), graphs.fingerprint_edges(edges_df), interval
    )


@pytest.mark.parametrize("shape", GRAPH_CASES)
def test_contraction_converges_in_few_iterations(spark, caplog, shape):
    caplog.set_level(logging.INFO, "linkweave")
    edges = random.Random(0).sample(GRAPH_CASES[shape], len(GRAPH_CASES[shape]))
    labels_df = connected_components(create_edge_df(spark, edges))
    assert collect_sorted_rows(labels_df) == sorted(
        brute_force.components(edges).items()
    )
    assert 1 < len(caplog.messages) <= 10
    assert caplog.messages[-1] == f"iteration {len(caplog.messages)} changed 0 labels"


def test_logs_and_snapshots_are_independent_of_row_order_and_partitioning(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "linkweave")
    edges, runs = GRAPH_CASES["shuffled path"], []
    reordered = [
        edge[::-1] for edge in random.Random(3).sample(edges, len(edges))
    ] + edges[:50]
    for n_partitions, rows in [(1, edges), (8, reordered)]:
        caplog.clear()
        edges_df = spark.createDataFrame(rows, "src long, dst long").repartition(
            n_partitions
        )
        snapshots = SnapshotStore(
            Workspace(spark, tmp_path / str(n_partitions)), "one graph"
        )
        with settings(
            spark,
            {**LARGE_INPUT_CONFIG, "spark.sql.shuffle.partitions": str(n_partitions)},
        ):
            connected_components(edges_df, snapshots)
        saved_snapshots = read_snapshots(
            spark, tmp_path / str(n_partitions) / "checkpoint"
        )
        runs.append((caplog.messages, saved_snapshots))
    assert runs[0] == runs[1]
    assert "iteration_3" in saved_snapshots and len(saved_snapshots) > 1


def test_contraction_uses_no_python_udfs(spark):
    edges_df = create_edge_df(spark, GRAPH_CASES["bridged cliques"])
    with written_plans() as plans:
        connected_components(edges_df)
    assert plans and not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow")
    )


def test_handles_duplicate_edges_self_loops_and_nulls(spark, as_if_large):
    edges_df = create_edge_df(
        spark, [(1, 2), (2, 1), (1, 2), (5, 5), (7, None), (None, None), (-3, 2)]
    )
    expected = [(-3, -3), (1, -3), (2, -3), (5, 5)]
    assert collect_sorted_rows(connected_components(edges_df)) == expected
    assert collect_sorted_rows(propagate_until_stable(edges_df).labels) == expected


def test_contraction_logs_label_changes_between_snapshots(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "linkweave.operators")
    edges_df = create_edge_df(spark, GRAPH_CASES["sparse random"])
    snapshots = create_snapshot_store(spark, edges_df, tmp_path, interval=1)
    connected_components(edges_df, snapshots)
    before = collect_sorted_rows(initialize_labels(edges_df))
    for iteration, message in enumerate(caplog.messages, start=1):
        after = collect_sorted_rows(snapshots.labels(iteration))
        assert (
            message
            == f"iteration {iteration} changed {len(set(after) - set(before))} labels"
        )
        before = after
    assert snapshots.newest().iteration == len(caplog.messages) > 1


def test_labels_propagate_one_hop_per_iteration(spark, tmp_path, as_if_large):
    edges_df = create_edge_df(
        spark, [*path(range(11)), *((10, leaf) for leaf in range(11, 60))]
    )
    snapshots = create_snapshot_store(spark, edges_df, tmp_path, interval=5)
    run = propagate_until_stable(edges_df, snapshots)
    assert run.changes == {**{i: 49 + 11 - i for i in range(1, 12)}, 12: 0}
    assert run.snapshot_iterations == [5, 10, 12]
    for iteration in run.snapshot_iterations:
        assert collect_sorted_rows(snapshots.labels(iteration)) == [
            (v, max(0, min(v, 11) - iteration)) for v in range(60)
        ]


def test_propagate_once_can_be_chained(spark):
    edges_df = create_edge_df(spark, path(range(5)))
    labels_df = propagate_once(edges_df, propagate_once(edges_df))
    assert collect_sorted_rows(labels_df) == [(0, 0), (1, 0), (2, 0), (3, 1), (4, 2)]


class TestResuming:
    FINAL = [(vertex, 0) for vertex in range(9)]

    @pytest.fixture
    def stopped(self, spark, tmp_path):
        """Return the edges and snapshot store of a run interrupted after saving iterations 3 and 6."""
        edges_df = create_edge_df(spark, path(range(9)))
        snapshots = create_snapshot_store(spark, edges_df, tmp_path)
        with pytest.raises(IterationLimitError):
            propagate_until_stable(edges_df, snapshots, resume=True, max_iterations=7)
        return edges_df, snapshots

    def test_resumes_from_latest_snapshot(self, stopped):
        run = propagate_until_stable(*stopped, resume=True)
        assert (run.resumed_from, list(run.changes)) == (6, [7, 8, 9])
        rerun = propagate_until_stable(*stopped, resume=True)
        assert (rerun.resumed_from, rerun.changes) == (9, {})
        assert (
            collect_sorted_rows(run.labels)
            == collect_sorted_rows(rerun.labels)
            == self.FINAL
        )

    def test_contraction_resumes_from_propagation_snapshot(self, stopped):
        assert (
            collect_sorted_rows(connected_components(*stopped, resume=True))
            == self.FINAL
        )
        assert stopped[1].newest().iteration == 8

    @pytest.mark.parametrize("lost", ["_manifest.json", "part-*"])
    def test_ignores_incomplete_snapshot(self, stopped, tmp_path, lost):
        for file in (tmp_path / "checkpoint" / "iteration_6").glob(lost):
            file.unlink()
        run = propagate_until_stable(*stopped, resume=True)
        assert (run.resumed_from, collect_sorted_rows(run.labels)) == (3, self.FINAL)

    def test_rejects_mismatched_graph_until_run_from_scratch(
        self, spark, stopped, tmp_path
    ):
        other_edges_df = create_edge_df(spark, [(0, 1), (7, 8)])
        snapshots = create_snapshot_store(spark, other_edges_df, tmp_path)
        with pytest.raises(SnapshotMismatchError):
            propagate_until_stable(other_edges_df, snapshots, resume=True)
        propagate_until_stable(other_edges_df, snapshots)
        assert (
            propagate_until_stable(other_edges_df, snapshots, resume=True).resumed_from
            == 2
        )


def test_snapshot_interval_must_be_positive(spark, small_wiki):
    with pytest.raises(ValueError, match="at least 1"):
        jobs.components_checkpointed(spark, small_wiki, snapshot_interval=0)


def read_snapshots(spark, snapshot_dir):
    return {
        subdir.name: collect_sorted_rows(spark.read.parquet(str(subdir)))
        for subdir in snapshot_dir.iterdir()
    }


@pytest.mark.parametrize("method", jobs.METHODS)
def test_link_graph_job_outputs_are_deterministic(spark, small_wiki, tmp_path, method):
    workspace = Workspace(spark, tmp_path)
    snapshots = []
    for n_partitions in ("1", "4"):
        with settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            report_df = jobs.link_graph_job(spark, small_wiki, tmp_path, method=method)
        assert_matches_sql(report_df, small_wiki, components_sql.LINK_GRAPH_JOB)
        assert collect_sorted_rows(
            workspace.read("mutual_links")
        ) == query_mutual_pairs(small_wiki)
        labels_df = workspace.read("components")
        assert_matches_sql(labels_df, small_wiki, components_sql.CONNECTED_COMPONENTS)
        snapshots.append(read_snapshots(spark, tmp_path / "checkpoint"))
    assert snapshots[0] == snapshots[1] and "iteration_3" in snapshots[0]
    assert spark.table("pagelinks").count() == spark.table("wiki_pagelinks").count() > 0


@pytest.mark.parametrize(
    "name",
    [
        "link_graph_job",
        "connected_components",
        "json_link_graph_job",
        "edge_list_components",
    ],
)
def test_job_resumes_from_custom_snapshot_folder(
    spark, small_wiki, tmp_path, caplog, name
):
    snapshot_dir = tmp_path / "elsewhere"
    job = partial(
        getattr(jobs, name), snapshot_interval=1, snapshot_folder=str(snapshot_dir)
    )
    job(spark, small_wiki)
    for manifest in snapshot_dir.glob("iteration_[2-9]/_manifest.json"):
        manifest.unlink()
    caplog.set_level(logging.INFO, "linkweave.operators")
    result_df = job(spark, small_wiki, resume=True)
    assert_matches_sql(result_df, small_wiki, getattr(components_sql, name.upper()))
    assert caplog.messages[0].startswith("iteration 2 ")
    assert caplog.messages[-1].endswith(" 0 labels")


def test_crash_recovery_preserves_progress_log_and_mutual_links(
    spark, small_wiki, medium_wiki, tmp_path
):
    with mock.patch.object(SnapshotStore, "newest", side_effect=OSError), pytest.raises(
        OSError
    ):
        jobs.link_graph_recovery_job(spark, small_wiki, tmp_path)
    mutual_link_files = sorted((tmp_path / "mutual_links").iterdir())
    with pytest.raises(SnapshotMismatchError):
        jobs.link_graph_recovery_job(spark, medium_wiki, tmp_path, resume=True)
    progress_df = jobs.link_graph_recovery_job(spark, small_wiki, tmp_path, resume=True)
    assert_matches_sql(progress_df, small_wiki, components_sql.LINK_GRAPH_RECOVERY_JOB)
    labels_df = Workspace(spark, tmp_path).read("components")
    assert_matches_sql(labels_df, small_wiki, components_sql.CONNECTED_COMPONENTS)
    assert sorted((tmp_path / "mutual_links").iterdir()) == mutual_link_files


def test_json_job_supports_single_file_output(spark, small_wiki, tmp_path):
    labels_df = jobs.json_link_graph_job(spark, small_wiki, tmp_path, single_file=True)
    assert len(list((tmp_path / "components").glob("part-*.json"))) == 1
    assert list((tmp_path / "checkpoint").glob("iteration_*/part-*.json"))
    inferred_df = Workspace(spark, tmp_path, "json").read("components")
    assert collect_sorted_rows(
        inferred_df.select(*labels_df.columns)
    ) == collect_sorted_rows(labels_df)


def test_giant_component_export_includes_edges(spark, small_wiki, tmp_path):
    exported_df = report_jobs.giant_component_export(spark, small_wiki, tmp_path)
    vertex_index = dict(collect_sorted_rows(exported_df.select("pageid", "vertex_no")))
    expected = [
        (vertex_index[a], vertex_index[b])
        for a, b in query_mutual_pairs(small_wiki)
        if a in vertex_index
    ]
    assert (
        collect_sorted_rows(Workspace(spark, tmp_path).read("giant_edges")) == expected
    )


def test_member_chunks_span_partitions(spark, as_if_large):
    labels_df = create_materialized_df(
        spark, [*((3 * n, 0) for n in range(25)), (1, 1), (4, 1)], LABEL_SCHEMA
    )
    giant_component_chunks = [
        (0, n, list(range(30 * n, min(30 * n + 30, 75), 3))) for n in range(3)
    ]
    assert collect_sorted_rows(component_reports.chunk_members(labels_df, 10)) == [
        *giant_component_chunks,
        (1, 0, [1, 4]),
    ]


@pytest.mark.parametrize(
    ("labels", "complaint"),
    [
        ([(1, 1), (2, 1)], "1 vertices have no label"),
        ([(1, 1), (2, 1), (3, 1), (3, 1)], "1 several"),
        ([(1, 1), (2, 1), (3, 3)], "1 edges have ends with different labels"),
    ],
)
def test_rejects_invalid_component_assignment(spark, labels, complaint):
    edges_df = create_edge_df(spark, path([1, 2, 3]))
    with pytest.raises(component_reports.InvalidAssignmentError, match=complaint):
        component_reports.validate_assignment(
            edges_df, create_materialized_df(spark, labels, LABEL_SCHEMA)
        )
