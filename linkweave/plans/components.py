"""Jobs that find the connected components of a dump's mutual links or of any edge list."""

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, posexplode

from linkweave.operators import component_reports, components, graphs, propagation
from linkweave.plans.common import (
    to_graph_columns,
    to_page_columns,
    job,
    build_mutual_pairs,
    read_edge_list,
    read_mutual_graph,
)
from linkweave.session import run_concurrently
from linkweave.sources import json_export
from linkweave.sources.inputs import Dump, fingerprint_dump
from linkweave.sources.scratch import materialize
from linkweave.sources.snapshots import SnapshotMismatchError, SnapshotStore
from linkweave.sources.workspace import Workspace

log = logging.getLogger(__name__)

METHODS = {
    "contraction": components.connected_components,
    "propagation": lambda *args: propagation.propagate_until_stable(*args).labels,
}

_PROGRESS_COLUMNS = "run_no", "iteration", "changes", "n_labels", "has_snapshot"


class ComponentRunConfig(NamedTuple):
    """Algorithm and snapshot settings for a connected components run.

    Labels are saved to the workspace's ``snapshot_folder`` every ``snapshot_interval``
    iterations and on completion. ``resume`` restarts from the latest snapshot. Both ``METHODS``
    produce the same components.
    """

    method: str
    snapshot_interval: int
    snapshot_folder: str
    resume: bool

    def find_components(self, pairs: DataFrame, workspace: Workspace) -> DataFrame:
        """Return component labels with output column names for materialized, distinct ``pairs``."""
        if self.method not in METHODS:
            raise ValueError(
                f"method must be one of {', '.join(METHODS)}, not {self.method}"
            )
        graph_id = graphs.fingerprint_edges(pairs)
        snapshots = SnapshotStore(
            workspace, graph_id, self.snapshot_interval, self.snapshot_folder
        )
        return to_page_columns(METHODS[self.method](pairs, snapshots, self.resume))


def write_link_graph(
    dump: Dump,
    workspace: Workspace,
    config: ComponentRunConfig,
    single_file: bool = False,
) -> DataFrame:
    """Write a dump's ``mutual_links`` and ``components``, then read back and return the latter."""
    dump.report_empty()
    pairs = to_graph_columns(
        workspace.store("mutual_links", to_page_columns(build_mutual_pairs(dump)))
    )
    labels = config.find_components(pairs, workspace)
    return workspace.store("components", labels, single_file=single_file)


@job
def link_graph_job(
    spark: SparkSession,
    input_root: str,
    workspace: str | None = None,
    top: int = 20,
    method: str = "contraction",
    snapshot_interval: int = 3,
    snapshot_folder: str = "checkpoint",
    resume: bool = False,
) -> DataFrame:
    """Run the full pipeline: write mutual links and components, and report the largest components.

    The four dump tables remain registered as views for ad hoc SQL queries.
    """
    dump = Dump.read(spark, input_root).as_views()
    config = ComponentRunConfig(method, snapshot_interval, snapshot_folder, resume)
    labels = write_link_graph(dump, Workspace(spark, workspace), config)
    return component_reports.get_largest_components(labels, top)


@job
def connected_components(
    spark: SparkSession,
    input_root: str,
    workspace: str | None = None,
    method: str = "contraction",
    snapshot_interval: int = 3,
    snapshot_folder: str = "checkpoint",
    resume: bool = False,
) -> DataFrame:
    """Label each mutually linked page with its component's minimum id and write the result."""
    config = ComponentRunConfig(method, snapshot_interval, snapshot_folder, resume)
    return write_link_graph(
        Dump.read(spark, input_root), Workspace(spark, workspace), config
    )


@job
def json_link_graph_job(
    spark: SparkSession,
    input_root: str,
    workspace: str | None = None,
    single_file: bool = False,
    method: str = "contraction",
    snapshot_interval: int = 3,
    snapshot_folder: str = "checkpoint",
    resume: bool = False,
) -> DataFrame:
    """Find the components of a JSON Lines export, with JSON Lines snapshots and outputs."""
    outputs = Workspace(spark, workspace, "json")
    export = json_export.prepare_export(input_root, outputs.root / "export")
    dump = Dump(*run_concurrently(spark, materialize, json_export.read_dump(export)))
    config = ComponentRunConfig(method, snapshot_interval, snapshot_folder, resume)
    return write_link_graph(dump, outputs, config, single_file)


@job
def edge_list_components(
    spark: SparkSession,
    input_root: str,
    workspace: str | None = None,
    mode: str = "overwrite",
    method: str = "contraction",
    snapshot_interval: int = 3,
    snapshot_folder: str = "checkpoint",
    resume: bool = False,
) -> DataFrame:
    """Find the components of a user-supplied edge list and write them with the given save mode."""
    outputs = Workspace(spark, workspace)
    edges = materialize(graphs.to_undirected(read_edge_list(spark, input_root)))
    config = ComponentRunConfig(method, snapshot_interval, snapshot_folder, resume)
    return outputs.store("components", config.find_components(edges, outputs), mode)


@job
def link_graph_recovery_job(
    spark: SparkSession,
    input_root: str,
    workspace: str | None = None,
    snapshot_folder: str = "checkpoint",
    snapshot_interval: int = 3,
    resume: bool = False,
    stop_after: int = 4,
) -> DataFrame:
    """Interrupt and resume the label propagation pipeline, and return its saved progress log.

    The first run writes the mutual links and stops after iteration ``stop_after``. A second run
    finishes using only the workspace state. ``resume`` skips the first run, as in crash recovery.
    """
    outputs = Workspace(spark, workspace)
    pairs = _load_or_write_mutual_pairs(spark, input_root, outputs, resume)
    snapshots = SnapshotStore(
        outputs, graphs.fingerprint_edges(pairs), snapshot_interval, snapshot_folder
    )

    def run_propagation(
        run_no: int, **options: object
    ) -> propagation.PropagationResult:
        def write_progress(
            iteration: int, changes: int, labels: DataFrame, has_snapshot: bool
        ) -> None:
            counter_columns = (
                lit(value).cast("long") for value in (run_no, iteration, changes)
            )
            entry = labels.agg(
                *counter_columns, count_distinct("component_id"), lit(has_snapshot)
            )
            mode = "overwrite" if run_no == iteration == 1 else "append"
            outputs.store("progress", entry.toDF(*_PROGRESS_COLUMNS), mode)

        return propagation.propagate_until_stable(
            pairs, snapshots, report=write_progress, **options
        )

    if resume and (outputs.root / "progress").is_complete():
        result = run_propagation(
            outputs.read("progress").agg(F.max("run_no")).first()[0] + 1, resume=True
        )
    else:
        try:
            result = run_propagation(1, max_iterations=stop_after)
        except propagation.IterationLimitError as exc:
            log.info("first run stopped: %s", exc)
            result = run_propagation(2, resume=True)
    outputs.store("components", to_page_columns(result.labels))
    return outputs.read("progress")


def _load_or_write_mutual_pairs(
    spark: SparkSession, input_root: str, outputs: Workspace, resume: bool
) -> DataFrame:
    """Write and return ``mutual_links``, or reuse it on resume; raise if it doesn't match the input."""
    fingerprint_path = outputs.root / "mutual_links/_dump"
    fingerprint = fingerprint_dump(spark, input_root, *Dump._fields)
    if not (resume and fingerprint_path.exists()):
        outputs.store(
            "mutual_links",
            to_page_columns(build_mutual_pairs(Dump.read(spark, input_root))),
        )
        fingerprint_path.write_text(fingerprint)
    pairs = to_graph_columns(outputs.read("mutual_links"))
    if fingerprint_path.read_text() != fingerprint:
        current_pairs = build_mutual_pairs(Dump.read(spark, input_root))
        if graphs.fingerprint_edges(current_pairs) != graphs.fingerprint_edges(pairs):
            raise SnapshotMismatchError(
                f"{outputs.root.uri} holds the progress of a different input"
            )
    return pairs


@job
def convergence_trace(spark: SparkSession, input_root: str) -> DataFrame:
    """Count label changes per iteration of label propagation on the mutual link graph."""
    result = propagation.propagate_until_stable(read_mutual_graph(spark, input_root))
    counts = lit(list(result.changes.values())).cast("array<long>")
    trace = spark.range(1).select(posexplode(counts).alias("index", "changes"))
    return trace.select((col("index") + 1).cast("long").alias("iteration"), "changes")


def _prepare_edges_and_snapshots(
    spark: SparkSession, input_root: str, outputs: Workspace, interval: int, folder: str
) -> tuple[DataFrame, SnapshotStore]:
    edges = materialize(graphs.to_undirected(read_edge_list(spark, input_root)))
    return edges, SnapshotStore(
        outputs, graphs.fingerprint_edges(edges), interval, folder
    )


@job
def components_checkpointed(
    spark: SparkSession,
    input_root: str,
    workspace: str | None = None,
    snapshot_interval: int = 3,
    snapshot_folder: str = "checkpoint",
) -> DataFrame:
    """Propagate labels over the edge list with periodic snapshots, and return all snapshots."""
    edges, snapshots = _prepare_edges_and_snapshots(
        spark,
        input_root,
        Workspace(spark, workspace),
        snapshot_interval,
        snapshot_folder,
    )
    snapshot_dfs = [
        snapshots.labels(iteration).select(
            lit(iteration).cast("long").alias("iteration"), "*"
        )
        for iteration in propagation.propagate_until_stable(
            edges, snapshots
        ).snapshot_iterations
    ]
    return to_page_columns(reduce(DataFrame.union, snapshot_dfs))


def resume_components(
    spark: SparkSession,
    input_root: str,
    outputs: Workspace,
    snapshot_interval: int = 3,
    max_iterations: int | None = None,
) -> DataFrame:
    """Propagate labels over the edge list from the latest snapshot, or from scratch if none exists.

    Writes and returns ``components``; ``resumed_round`` is the iteration the run started from.
    """
    edges, snapshots = _prepare_edges_and_snapshots(
        spark, input_root, outputs, snapshot_interval, "checkpoint"
    )
    result = propagation.propagate_until_stable(
        edges, snapshots, resume=True, max_iterations=max_iterations
    )
    saved_labels = outputs.store("components", to_page_columns(result.labels))
    return saved_labels.withColumn(
        "resumed_round", lit(result.resumed_from).cast("long")
    )


@job
def components_resumed(
    spark: SparkSession,
    input_root: str,
    workspace: str | None = None,
    snapshot_interval: int = 3,
    stop_after: int = 4,
) -> DataFrame:
    """Find the edge list's components in two runs: the first stops early, the second resumes.

    The runs share only the input and the snapshots, as after a crash or a maintenance window.
    """
    outputs = Workspace(spark, workspace)
    try:
        resume_components(
            spark, input_root, outputs, snapshot_interval, max_iterations=stop_after
        )
    except propagation.IterationLimitError as exc:
        log.info("first run stopped: %s", exc)
    return resume_components(spark, input_root, outputs, snapshot_interval)


@job
def vertex_labels(
    spark: SparkSession, input_root: str, workspace: str | None = None
) -> DataFrame:
    """Write the edge list's components as JSON Lines, validate them, and list labels per page."""
    edges = read_edge_list(spark, input_root)
    labels = to_page_columns(components.connected_components(edges))
    saved_labels = to_graph_columns(
        Workspace(spark, workspace, "json").store("components", labels)
    )
    component_reports.validate_assignment(edges, saved_labels)
    return to_page_columns(component_reports.collect_labels_per_vertex(saved_labels))


@job
def non_null_pairs(spark: SparkSession, input_root: str) -> DataFrame:
    """Drop edges with a null endpoint from the edge list."""
    return to_page_columns(graphs.drop_null_edges(read_edge_list(spark, input_root)))


@job
def graph_vertices(spark: SparkSession, input_root: str) -> DataFrame:
    """List the edge list's distinct vertices, ignoring edges with a null endpoint."""
    return to_page_columns(graphs.vertices(read_edge_list(spark, input_root)))


@job
def symmetric_edges(spark: SparkSession, input_root: str) -> DataFrame:
    """Clean and deduplicate the edge list, returning each edge in both directions."""
    edges = graphs.symmetrize(read_edge_list(spark, input_root))
    return edges.toDF("source_vertex", "target_vertex")


@job
def initial_labels(spark: SparkSession, input_root: str) -> DataFrame:
    """Initialize label propagation by labelling each vertex in the edge list with its own id."""
    return to_page_columns(
        propagation.initialize_labels(read_edge_list(spark, input_root))
    )


@job
def propagate_labels(spark: SparkSession, input_root: str) -> DataFrame:
    """Run one iteration of label propagation from the edge list's initial labels."""
    return to_page_columns(
        propagation.propagate_once(read_edge_list(spark, input_root))
    )
